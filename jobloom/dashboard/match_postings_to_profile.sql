WITH scored AS (
    SELECT job_link, (count(*) FILTER (owned))::INT AS matched_count,
           matched_count / (5 + count(*) FILTER (NOT owned)) AS score,
           coalesce(string_agg(skill, ',' ORDER BY skill) FILTER (NOT owned), '') AS missing_skills
    FROM (SELECT *, skill IN ('sql', 'python', 'etl', 'data modeling', 'communication') AS owned FROM link_skills)
    WHERE job_link IN (SELECT job_link FROM postings) GROUP BY job_link
)
SELECT job_link, (row_number() OVER (ORDER BY score DESC, job_link))::INT AS place,
       matched_count, score, missing_skills
FROM scored WHERE matched_count > 0 QUALIFY place <= 100
