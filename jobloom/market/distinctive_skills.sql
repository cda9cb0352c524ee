WITH members AS (
    SELECT DISTINCT search_position, job_link, skill FROM postings JOIN link_skills USING (job_link)
),
pairs AS (SELECT search_position, skill, count(*) AS link_count FROM members GROUP BY ALL),
positions AS (SELECT search_position, count(DISTINCT job_link) AS size FROM members GROUP BY ALL),
skills AS (SELECT skill, count(DISTINCT job_link) AS overall FROM members GROUP BY ALL),
lifted AS (
    SELECT *, link_count * (SELECT count(DISTINCT job_link) FROM members) / (size * overall) AS lift
    FROM pairs JOIN positions USING (search_position) JOIN skills USING (skill) WHERE link_count >= 5
)
SELECT search_position,
       (row_number() OVER (PARTITION BY search_position ORDER BY lift DESC, link_count DESC, skill))::INT
           AS place,
       skill, link_count, lift
FROM lifted QUALIFY place <= 10
