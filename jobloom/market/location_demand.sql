SELECT search_country,
       nullif(trim(string_split(job_location, ',')[1], ' '), '') AS city,
       nullif(trim(string_split(job_location, ',')[2], ' '), '') AS region,
       count(DISTINCT job_link) AS link_count,
       count(DISTINCT job_link) FILTER (job_type = 'Onsite') AS onsite_count,
       count(DISTINCT job_link) FILTER (job_type = 'Hybrid') AS hybrid_count,
       count(DISTINCT job_link) FILTER (job_type = 'Remote') AS remote_count
FROM postings WHERE job_link IS NOT NULL AND contains(job_title, 'Data Engineer') GROUP BY ALL
