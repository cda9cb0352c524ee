SELECT nullif(job_link, '') AS job_link, job_title, nullif(company, '') AS company,
       nullif(job_location, '') AS job_location, nullif(job_skills, '') AS job_skills,
       nullif(job_summary, '') AS job_summary
FROM searched
