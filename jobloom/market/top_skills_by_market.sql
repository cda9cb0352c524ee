WITH members AS (
    SELECT DISTINCT search_country, search_position, job_link, skill
    FROM postings JOIN link_skills USING (job_link)
),
totals AS (SELECT search_country, search_position, count(DISTINCT job_link) AS total FROM members GROUP BY ALL)
SELECT search_country, search_position,
       (row_number() OVER (PARTITION BY search_country, search_position ORDER BY count(*) DESC, skill))::INT
           AS place,
       skill, count(*) AS link_count, count(*) / total AS share
FROM members JOIN totals USING (search_country, search_position)
GROUP BY search_country, search_position, skill, total QUALIFY place <= 10
