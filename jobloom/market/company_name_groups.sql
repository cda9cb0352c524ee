WITH spellings AS (
    SELECT company, count(*) AS job_count, regexp_extract_all(lower(company), '[\p{L}\p{Nd}]+') AS words
    FROM postings WHERE company IS NOT NULL GROUP BY company
),
keyed AS (
    SELECT company, job_count, coalesce(array_to_string(
        CASE WHEN len(words) > 1 AND words[-1] IN ('inc', 'llc', 'ltd') THEN words[1:-2] ELSE words END, ' '
    ), '') AS company_key
    FROM spellings
)
SELECT company, company_key,
       first(company) OVER (PARTITION BY company_key ORDER BY job_count DESC, company) AS canonical_name,
       job_count, (sum(job_count) OVER (PARTITION BY company_key))::BIGINT AS group_job_count
FROM keyed
