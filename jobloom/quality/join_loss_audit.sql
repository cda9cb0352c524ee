WITH links AS (
    SELECT job_link, count(*) FILTER (feed = 1) AS p, count(*) FILTER (feed = 2) AS k,
           count(*) FILTER (feed = 3) AS s
    FROM (
        SELECT job_link, 1 AS feed FROM postings
        UNION ALL SELECT job_link, 2 FROM posting_skills
        UNION ALL SELECT job_link, 3 FROM posting_summaries
    )
    GROUP BY job_link
)
SELECT p > 0 AS in_postings, k > 0 AS in_skills, s > 0 AS in_summaries, count(*) AS link_count,
       sum(p)::BIGINT AS posting_rows, sum(k)::BIGINT AS skill_rows, sum(s)::BIGINT AS summary_rows,
       sum(p * k * s)::BIGINT AS wide_rows
FROM links WHERE job_link IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT false, false, false, 0, p, k, s, 0 FROM links WHERE job_link IS NULL
