WITH windowed AS (
    SELECT title_input,
           date_trunc('hour', make_timestamp(epoch_us(searched_at))) - to_hours(unnest(range(6)))
               AS window_start
    FROM (SELECT DISTINCT * FROM title_searches WHERE title_input IS NOT NULL)
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, title_input))::INT AS place,
       title_input, count(*) AS search_count
FROM windowed GROUP BY window_start, title_input QUALIFY place <= 10
