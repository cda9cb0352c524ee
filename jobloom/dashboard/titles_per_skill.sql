SELECT skill,
       (row_number() OVER (PARTITION BY skill ORDER BY count(DISTINCT job_link) DESC, title))::INT AS place,
       title, count(DISTINCT job_link) AS link_count
FROM (SELECT job_link, lower(trim(job_title, ' ')) AS title FROM postings) JOIN link_skills USING (job_link)
WHERE title <> '' GROUP BY skill, title QUALIFY place <= 10
