WITH texts AS (
    SELECT job_link, regexp_extract_all(lower(job_summary), '[\p{L}\p{Nd}]+') AS words,
           len(words) AS size, avg(len(words)) OVER () AS mean_size, count(*) OVER () AS total
    FROM link_summaries
),
hits AS (
    SELECT job_link, size, mean_size, total, count(*) AS f, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts)
    WHERE word IN ('warehouse', 'sql', 'remote') GROUP BY job_link, size, mean_size, total, word
),
scored AS (
    SELECT job_link, sum(
        ln(1 + (total - holders + 0.5) / (holders + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) AS score
    FROM hits GROUP BY job_link
)
SELECT job_link, (row_number() OVER (ORDER BY round(score, 9) DESC, job_link))::INT AS place, score
FROM scored QUALIFY place <= 100
