WITH paid AS (
    SELECT DISTINCT job_link, search_position, job_level, (yearly_low + yearly_high) / 2 AS pay
    FROM postings JOIN link_pay USING (job_link)
    WHERE search_position IS NOT NULL AND job_level IS NOT NULL AND pay > 0
),
ratios AS (SELECT job_link, pay / median(pay) OVER (PARTITION BY search_position, job_level) AS ratio FROM paid)
SELECT skill, count(*) AS link_count, median(ratio) - 1 AS premium
FROM (SELECT job_link, min(ratio) AS ratio FROM ratios GROUP BY job_link) JOIN link_skills USING (job_link)
GROUP BY skill HAVING count(*) >= 5
