WITH titles AS (
    SELECT job_title, count(DISTINCT job_link) AS link_count,
           regexp_extract_all(lower(job_title), '[\pL\p{Nd}]+') AS title_words
    FROM postings WHERE job_title IS NOT NULL GROUP BY job_title
),
positions AS (
    SELECT DISTINCT search_position, regexp_extract_all(lower(search_position), '[\pL\p{Nd}]+') AS words
    FROM postings WHERE len(words) > 0
),
supports AS (SELECT job_title, search_position, count(DISTINCT job_link) AS support FROM postings GROUP BY ALL),
options AS (
    SELECT job_title, search_position, len(words) AS length FROM titles JOIN positions
        ON contains(' ' || array_to_string(title_words, ' ') || ' ', ' ' || array_to_string(words, ' ') || ' ')
    UNION ALL
    SELECT job_title, search_position, 0 FROM supports JOIN positions USING (search_position) WHERE support > 0
),
best AS (
    SELECT job_title, search_position, CASE WHEN length > 0 THEN 'title' ELSE 'search' END AS basis
    FROM options LEFT JOIN supports USING (job_title, search_position)
    QUALIFY row_number() OVER (
        PARTITION BY job_title ORDER BY length DESC, coalesce(support, 0) DESC, search_position
    ) = 1
)
SELECT job_title, search_position AS standard_position, basis, link_count FROM titles LEFT JOIN best USING (job_title)
