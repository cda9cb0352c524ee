SELECT company, job_count, place FROM searched_companies
