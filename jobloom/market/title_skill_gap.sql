WITH members AS (
    SELECT skill,
           CASE WHEN contains(job_title, 'Data Analyst') THEN job_link END AS source,
           CASE WHEN contains(job_title, 'Data Engineer') THEN job_link END AS target
    FROM postings JOIN link_skills USING (job_link)
),
counts AS (
    SELECT skill, count(DISTINCT source) AS source_count, count(DISTINCT target) AS target_count,
           (SELECT greatest(count(DISTINCT source), 1) FROM members) AS sources,
           (SELECT greatest(count(DISTINCT target), 1) FROM members) AS targets
    FROM members GROUP BY skill
)
SELECT skill, source_count, target_count,
       source_count / sources AS source_share, target_count / targets AS target_share,
       row_number() OVER (ORDER BY target_count * sources - source_count * targets DESC, skill) AS place
FROM counts WHERE source_count + target_count > 0
