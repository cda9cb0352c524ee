SELECT title_input,
       (row_number() OVER (PARTITION BY title_input ORDER BY count(*) DESC, skill))::INT AS place,
       skill, count(*) AS skill_count
FROM (SELECT title_input, unnest(string_split(job_skills, ',')) AS skill FROM found)
GROUP BY title_input, skill QUALIFY place <= 100
