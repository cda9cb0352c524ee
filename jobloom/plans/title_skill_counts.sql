SELECT job_title, skill, count(*) AS skill_count
FROM (SELECT job_title, unnest(string_split(job_skills, ',')) AS skill FROM wide)
WHERE job_title IS NOT NULL GROUP BY job_title, skill
