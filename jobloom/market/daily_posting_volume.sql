SELECT *, (sum(new_links) OVER (by_day ROWS 6 PRECEDING))::BIGINT AS links_7d,
       (sum(new_links) OVER by_day)::BIGINT AS running_total
FROM daily_links WINDOW by_day AS (PARTITION BY search_country ORDER BY seen_day)
