WITH titles AS (
    SELECT job_link, job_title FROM observations
    QUALIFY row_number() OVER (
        PARTITION BY job_link ORDER BY processed_at DESC NULLS LAST, job_title DESC NULLS LAST
    ) = 1
)
SELECT job_title, skill, count(*) AS link_count
FROM titles JOIN link_skills USING (job_link) WHERE job_title IS NOT NULL GROUP BY job_title, skill
