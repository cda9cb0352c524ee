WITH latest AS (
    SELECT *, coalesce(processed_at, TIMESTAMP '-infinity') AS instant
    FROM observations WHERE job_link IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_link, delivery_day IS NULL
        ORDER BY processed_at DESC NULLS LAST,
            job_title DESC NULLS LAST, company DESC NULLS LAST, job_location DESC NULLS LAST,
            job_level DESC NULLS LAST, job_type DESC NULLS LAST
    ) = 1
),
compared AS (
    SELECT n.job_link,
           concat_ws(',',
               CASE WHEN n.job_title IS DISTINCT FROM o.job_title THEN 'job_title' END,
               CASE WHEN n.company IS DISTINCT FROM o.company THEN 'company' END,
               CASE WHEN n.job_location IS DISTINCT FROM o.job_location THEN 'job_location' END,
               CASE WHEN n.job_level IS DISTINCT FROM o.job_level THEN 'job_level' END,
               CASE WHEN n.job_type IS DISTINCT FROM o.job_type THEN 'job_type' END
           ) AS differing,
           CASE WHEN o.job_link IS NULL THEN 'new' WHEN n.instant < o.instant THEN 'stale'
                WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END AS status
    FROM latest n LEFT JOIN latest o ON n.job_link = o.job_link AND o.delivery_day IS NULL
    WHERE n.delivery_day IS NOT NULL
)
SELECT job_link, status, CASE status WHEN 'changed' THEN differing ELSE '' END AS changed_columns
FROM compared
