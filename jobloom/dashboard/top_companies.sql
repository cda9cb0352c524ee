SELECT company, job_count FROM searched_companies WHERE place <= 25
