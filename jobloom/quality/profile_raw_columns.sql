WITH cells AS (
    SELECT 'postings' AS table_name, *
    FROM postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'posting_skills', *
    FROM posting_skills UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'posting_summaries', *
    FROM posting_summaries UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
tallied AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS n FROM cells)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length, first(cell ORDER BY n DESC, cell) AS top_value,
       max(n) AS top_count
FROM tallied GROUP BY table_name, column_name
