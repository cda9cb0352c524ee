WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS label_count FROM link_spellings
    WHERE job_link IN (SELECT job_link FROM postings WHERE contains(lower(job_title), 'data engineer'))
)
SELECT skill, first(label ORDER BY label_count DESC, label) AS label,
       count(DISTINCT job_link) AS link_count,
       link_count / (SELECT count(DISTINCT job_link) FROM taken) AS share
FROM taken GROUP BY skill ORDER BY link_count DESC, skill LIMIT 100
