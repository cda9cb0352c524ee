SELECT skill, count(*) AS link_count, count(*) FILTER (closed) AS closed_count, sum(expected) AS expected_count,
       closed_count / nullif(expected_count, 0) AS closing_ratio
FROM (
    SELECT job_link, closed, (days_open + 1) * sum(closed::INT) OVER kind / sum(days_open + 1) OVER kind AS expected
    FROM link_lifetimes WINDOW kind AS (PARTITION BY search_position, job_level)
)
JOIN link_skills USING (job_link)
GROUP BY skill
