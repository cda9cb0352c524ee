WITH states AS (
    SELECT *, to_json([job_title, company, job_location, job_level, job_type])::VARCHAR AS state
    FROM observations WHERE job_link IS NOT NULL AND processed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_link, processed_at
        ORDER BY job_title DESC NULLS LAST, company DESC NULLS LAST, job_location DESC NULLS LAST,
            job_level DESC NULLS LAST, job_type DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY job_link ORDER BY processed_at)
)
SELECT job_link, (row_number() OVER by_time)::INT AS version_no,
       job_title, company, job_location, job_level, job_type,
       processed_at AS valid_from, lead(processed_at) OVER by_time AS valid_to
FROM starts WINDOW by_time AS (PARTITION BY job_link ORDER BY processed_at)
