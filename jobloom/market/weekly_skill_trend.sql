WITH counts AS (SELECT skill, week_start, count(*) AS n FROM weekly_skills GROUP BY ALL),
totals AS (SELECT week_start, count(DISTINCT job_link) AS n FROM weekly_skills GROUP BY ALL)
SELECT c.skill, c.week_start, c.n AS link_count, c.n / t.n AS share,
       coalesce(earlier.n, 0) / earlier_total.n AS previous_share
FROM counts c JOIN totals t ON t.week_start = c.week_start
LEFT JOIN counts earlier ON earlier.skill = c.skill AND earlier.week_start = c.week_start - 7
LEFT JOIN totals earlier_total ON earlier_total.week_start = c.week_start - 7
