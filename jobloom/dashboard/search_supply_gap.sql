SELECT title_input, count(DISTINCT search_id) AS search_count, coalesce(jobs, 0) AS job_count,
       job_count / search_count AS jobs_per_search
FROM title_searches LEFT JOIN (SELECT title_input, count(*) AS jobs FROM found GROUP BY ALL) USING (title_input)
WHERE title_input IS NOT NULL GROUP BY title_input, jobs
