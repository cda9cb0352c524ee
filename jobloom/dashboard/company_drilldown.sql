SELECT job_title, job_location, job_level, job_type, last_processed_day, job_skills,
       count(*) OVER () AS company_total
FROM searched WHERE company = 'O''Varrel Staffing'
ORDER BY job_title NULLS LAST, job_location NULLS LAST, job_level NULLS LAST, job_type NULLS LAST,
         last_processed_day NULLS LAST, job_skills NULLS LAST
LIMIT 100
