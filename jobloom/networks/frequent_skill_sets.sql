WITH frequent AS (
    SELECT *, (SELECT count(DISTINCT job_link) FROM link_skills) AS total FROM link_skills
    QUALIFY count(*) OVER (PARTITION BY skill) >= greatest(5, total / 100)
),
twos AS (
    SELECT f.*, s.skill || ',' || f.skill AS skills, 2 AS set_size
    FROM frequent s JOIN frequent f ON f.job_link = s.job_link AND f.skill > s.skill
    QUALIFY count(*) OVER (PARTITION BY s.skill, f.skill) >= greatest(5, f.total / 100)
),
threes AS (
    SELECT f.*, s.skills || ',' || f.skill AS skills, 3 AS set_size
    FROM twos s JOIN frequent f ON f.job_link = s.job_link AND f.skill > s.skill
    QUALIFY count(*) OVER (PARTITION BY s.skills, f.skill) >= greatest(5, f.total / 100)
),
fours AS (
    SELECT f.*, s.skills || ',' || f.skill AS skills, 4 AS set_size
    FROM threes s JOIN frequent f ON f.job_link = s.job_link AND f.skill > s.skill
)
SELECT skills, set_size, count(*) AS link_count, count(*) / total AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY skills, set_size, total HAVING count(*) >= greatest(5, total / 100)
