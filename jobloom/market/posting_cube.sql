SELECT search_country, job_level, job_type,
       grouping(search_country) = 1 AS all_countries, grouping(job_level) = 1 AS all_levels,
       grouping(job_type) = 1 AS all_types,
       count(*) AS job_count, count(DISTINCT company) AS company_count
FROM wide GROUP BY CUBE (search_country, job_level, job_type) HAVING count(*) > 0
