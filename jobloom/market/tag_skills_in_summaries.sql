WITH known AS (SELECT skill FROM link_skills GROUP BY skill HAVING count(*) >= 10),
mentions AS MATERIALIZED (
    SELECT job_link, skill, body
    FROM (SELECT job_link, lower(job_summary) AS body FROM link_summaries) JOIN known ON contains(body, skill)
)
SELECT m.job_link, m.skill, own.skill IS NOT NULL AS listed
FROM mentions m LEFT JOIN link_skills own ON own.job_link = m.job_link AND own.skill = m.skill
WHERE regexp_matches(body, '(^|[^\p{L}\p{Nd}])\Q' || m.skill || '\E($|[^\p{L}\p{Nd}])')
