WITH counted AS (SELECT *, count(*) OVER (PARTITION BY skill) AS n FROM link_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS link_count,
       count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
       count(*) * (SELECT count(DISTINCT job_link) FROM link_skills) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.job_link = b.job_link AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n HAVING count(*) >= 5
