WITH variants AS (
    SELECT job_link, 1 AS feed, n FROM (SELECT *, count(*) AS n FROM postings GROUP BY ALL)
    UNION ALL SELECT job_link, 2, count(*) FROM posting_skills GROUP BY job_link, job_skills
    UNION ALL SELECT job_link, 3, count(*) FROM posting_summaries GROUP BY job_link, job_summary
)
SELECT job_link,
       coalesce(sum(n) FILTER (feed = 1), 0)::BIGINT AS posting_rows,
       coalesce(sum(n) FILTER (feed = 2), 0)::BIGINT AS skill_rows,
       coalesce(sum(n) FILTER (feed = 3), 0)::BIGINT AS summary_rows,
       posting_rows * skill_rows * summary_rows AS wide_rows,
       count(*) > count(DISTINCT feed) AS conflicting
FROM variants WHERE job_link IS NOT NULL
GROUP BY job_link HAVING greatest(posting_rows, skill_rows, summary_rows) > 1
