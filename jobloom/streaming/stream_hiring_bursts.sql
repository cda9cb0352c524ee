WITH gaps AS (
    SELECT company, job_link, seen_date,
           seen_date - lag(seen_date) OVER (PARTITION BY company ORDER BY seen_date) AS gap
    FROM dated_postings WHERE job_link IS NOT NULL AND company IS NOT NULL AND seen_date IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY company ORDER BY seen_date) AS spell FROM gaps
)
SELECT company, min(seen_date) AS start_day, max(seen_date) AS end_day,
       count(DISTINCT job_link) AS link_count
FROM spells GROUP BY company, spell HAVING link_count >= 3
