SELECT processed_at::DATE AS processed_day, company, count(DISTINCT job_link) AS link_count
FROM dated_postings WHERE job_link IS NOT NULL AND processed_at IS NOT NULL GROUP BY ALL
