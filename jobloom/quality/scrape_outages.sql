SELECT *, median(new_links) OVER (PARTITION BY search_country, dayofweek(seen_day)) AS usual_links
FROM daily_links QUALIFY usual_links >= 5 AND new_links < 0.25 * usual_links
