WITH latest AS (
    SELECT * EXCLUDE (is_being_worked, delivery_day, processed_at, seen_date)
    FROM dated_postings WHERE job_link IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_link ORDER BY processed_at DESC NULLS LAST,
        last_processed_time DESC NULLS LAST, got_summary DESC NULLS LAST, got_ner DESC NULLS LAST,
        is_being_worked DESC NULLS LAST, job_title DESC NULLS LAST, company DESC NULLS LAST,
        job_location DESC NULLS LAST, first_seen DESC NULLS LAST, search_city DESC NULLS LAST,
        search_country DESC NULLS LAST, search_position DESC NULLS LAST, job_level DESC NULLS LAST,
        job_type DESC NULLS LAST
    ) = 1
),
longest AS (
    SELECT * FROM posting_skills WHERE job_skills IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_link ORDER BY length(job_skills) DESC, job_skills DESC) = 1
)
SELECT * FROM latest LEFT JOIN longest USING (job_link) LEFT JOIN link_summaries USING (job_link)
