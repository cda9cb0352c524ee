SELECT *, min(days_open) FILTER (round(survival, 9) <= 0.5)
          OVER (PARTITION BY search_position, job_level) AS median_days
FROM (
    SELECT *, product(1 - closed_count / at_risk)
              OVER (PARTITION BY search_position, job_level ORDER BY days_open) AS survival
    FROM (
        SELECT search_position, job_level, days_open,
               sum(count(*)) OVER (PARTITION BY search_position, job_level ORDER BY days_open DESC)::BIGINT AS at_risk,
               count(*) FILTER (closed) AS closed_count, count(*) FILTER (NOT closed) AS censored_count
        FROM link_lifetimes GROUP BY search_position, job_level, days_open
    )
)
