WITH named AS (SELECT DISTINCT company, job_link FROM postings WHERE company IS NOT NULL AND job_link IS NOT NULL),
profiles AS (
    SELECT company, count(*) AS skill_count, list(skill ORDER BY n DESC, skill)[1:5] AS leading_skills
    FROM (SELECT company, skill, count(*) AS n FROM named JOIN link_skills USING (job_link) GROUP BY ALL)
    GROUP BY company
)
SELECT company, link_count, coalesce(skill_count, 0) AS skill_count,
       coalesce(array_to_string(leading_skills, ','), '') AS top_skills
FROM (SELECT company, count(*) AS link_count FROM named GROUP BY company) LEFT JOIN profiles USING (company)
