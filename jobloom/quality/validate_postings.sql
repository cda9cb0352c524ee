WITH typed AS (
    SELECT job_link, processed_at, seen_date AS first_seen_date,
           CASE got_summary WHEN 't' THEN true WHEN 'f' THEN false END AS got_summary,
           CASE got_ner WHEN 't' THEN true WHEN 'f' THEN false END AS got_ner,
           CASE is_being_worked WHEN 't' THEN true WHEN 'f' THEN false END AS is_being_worked
    FROM dated_postings
)
SELECT *, concat_ws(',',
    CASE WHEN coalesce(job_link, '') = '' THEN 'link' END,
    CASE WHEN processed_at IS NULL THEN 'time' END,
    CASE WHEN first_seen_date IS NULL THEN 'date' END,
    CASE WHEN got_summary IS NULL OR got_ner IS NULL OR is_being_worked IS NULL THEN 'flag' END
) AS problems
FROM typed
