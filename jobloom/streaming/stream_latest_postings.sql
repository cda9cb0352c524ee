SELECT job_link, processed_at, job_title, company, job_location, job_level, job_type, delivery_day,
       count(*) OVER (PARTITION BY job_link) AS times_seen
FROM observations WHERE job_link IS NOT NULL AND delivery_day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_link
    ORDER BY processed_at DESC NULLS LAST, delivery_day DESC,
            job_title DESC NULLS LAST, company DESC NULLS LAST, job_location DESC NULLS LAST,
            job_level DESC NULLS LAST, job_type DESC NULLS LAST
) = 1
