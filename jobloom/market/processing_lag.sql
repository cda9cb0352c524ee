WITH lags AS (
    SELECT search_country,
           floor((epoch_us(processed_at) - epoch_us(seen_date::TIMESTAMP)) / 1000000)::BIGINT AS lag
    FROM dated_postings
),
sorted AS (
    SELECT search_country, count(*) AS row_count, count(*) FILTER (lag < 0) AS negative_count,
           list(lag ORDER BY lag) AS ascending
    FROM lags WHERE lag IS NOT NULL GROUP BY search_country
)
SELECT search_country, row_count, negative_count,
       ascending[(50 * row_count + 99) // 100] AS p50_seconds,
       ascending[(90 * row_count + 99) // 100] AS p90_seconds,
       ascending[(99 * row_count + 99) // 100] AS p99_seconds,
       ascending[row_count] AS max_seconds
FROM sorted
