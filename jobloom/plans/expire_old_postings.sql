SELECT search_country,
       count(*) FILTER (last_processed_day <= '2024-02-10') AS removed_rows,
       count(*) - removed_rows AS kept_rows,
       min(last_processed_day) FILTER (last_processed_day > '2024-02-10') AS oldest_kept_day
FROM wide GROUP BY search_country
