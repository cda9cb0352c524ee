WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM wide) ON COLUMNS(*) INTO NAME column_name VALUE filled_count
)
SELECT column_name,
       list_position([
           'job_link', 'last_processed_time', 'got_summary', 'got_ner', 'job_title', 'company',
           'job_location', 'first_seen', 'search_city', 'search_country', 'search_position',
           'job_level', 'job_type', 'last_processed_day', 'job_skills', 'job_summary'
       ], column_name)::INT AS ordinal,
       'string' AS data_type, (SELECT count(*) FROM wide) AS row_count, filled_count
FROM filled
