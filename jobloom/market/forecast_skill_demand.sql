WITH counts AS (SELECT skill, week_start, count(*) AS n FROM weekly_skills GROUP BY ALL),
spans AS (
    SELECT skill, (SELECT min(week_start) FROM counts) AS first_week,
           (SELECT (max(week_start) - min(week_start)) // 7 + 1 FROM counts)::INT AS weeks
    FROM counts GROUP BY skill HAVING sum(n) >= 20
),
fitted AS (
    SELECT s.skill, first_week, weeks, sum(n)::BIGINT AS link_count,
           CASE WHEN weeks > 1 THEN regr_slope(coalesce(n, 0), x) ELSE 0 END AS rise
    FROM (SELECT *, unnest(range(weeks))::INT AS x FROM spans) s
    LEFT JOIN counts c ON c.skill = s.skill AND c.week_start = first_week + 7 * x
    GROUP BY s.skill, first_week, weeks
)
SELECT skill, link_count, round(rise, 6) AS slope, first_week + 7 * weeks AS forecast_week,
       round(greatest(link_count / weeks + rise * (weeks + 1) / 2, 0), 6) AS forecast
FROM fitted
