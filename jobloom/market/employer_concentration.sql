WITH sizes AS (
    SELECT search_country, search_position, company, count(DISTINCT job_link) AS size,
           size / sum(size) OVER (PARTITION BY search_country, search_position) AS share
    FROM postings
    WHERE job_link IS NOT NULL AND company IS NOT NULL
      AND search_country IS NOT NULL AND search_position IS NOT NULL
    GROUP BY search_country, search_position, company
)
SELECT search_country, search_position, count(*) AS company_count, sum(size)::BIGINT AS job_count,
       first(company ORDER BY size DESC, company) AS top_company, max(share) AS top_share,
       sum(share * share) AS concentration
FROM sizes GROUP BY search_country, search_position
