SELECT last_processed_day, count(*) AS row_count, count(DISTINCT job_link) AS link_count,
       sum(coalesce(length(job_skills), 0) + coalesce(length(job_summary), 0))::BIGINT AS text_chars
FROM wide GROUP BY last_processed_day
