SELECT 'skills' AS section, place, skill AS label, skill_count AS amount
FROM searched_skills WHERE place <= 100
UNION ALL SELECT 'top_companies', place, company, job_count FROM searched_companies WHERE place <= 25
UNION ALL SELECT 'default_companies', place, company, job_count FROM searched_companies WHERE place <= 50
UNION ALL SELECT 'company_options', place, company, job_count FROM searched_companies
