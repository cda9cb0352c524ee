WITH members AS (
    SELECT DISTINCT company, job_link, skill FROM postings JOIN link_skills USING (job_link)
    WHERE company IS NOT NULL
),
counted AS (
    SELECT company, row_number() OVER (ORDER BY count(DISTINCT job_link) DESC, company) <= 25 AS leads
    FROM members GROUP BY company HAVING count(DISTINCT job_link) >= 5
),
vectors AS (
    SELECT company, leads, skill, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY company)) AS norm
    FROM members JOIN counted USING (company) GROUP BY company, leads, skill
),
cosines AS (
    SELECT a.company, b.company AS competitor, sum(a.n * b.n) / (a.norm * b.norm) AS similarity
    FROM vectors a JOIN vectors b ON a.skill = b.skill AND a.company <> b.company
    WHERE a.leads GROUP BY a.company, b.company, a.norm, b.norm
)
SELECT company,
       (row_number() OVER (PARTITION BY company ORDER BY round(similarity, 9) DESC, competitor))::INT AS place,
       competitor, similarity
FROM cosines QUALIFY place <= 10
