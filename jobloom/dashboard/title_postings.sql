SELECT company, job_title, job_location, job_level, job_type, last_processed_day, job_skills FROM searched
