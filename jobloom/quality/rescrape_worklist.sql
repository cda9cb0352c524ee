WITH needs AS (
    SELECT p.*,
           NOT EXISTS (
               SELECT 1 FROM posting_skills k
               WHERE k.job_link = p.job_link AND regexp_matches(job_skills, '[^ ,]')
           ) AS needs_skills,
           NOT EXISTS (
               SELECT 1 FROM posting_summaries s
               WHERE s.job_link = p.job_link AND regexp_matches(job_summary, '[^ ]')
           ) AS needs_summary
    FROM postings p WHERE job_link IS NOT NULL
)
SELECT job_link, needs_skills, needs_summary,
       count(*) FILTER (needs_skills AND got_ner = 't' OR needs_summary AND got_summary = 't') > 0
           AS flag_wrong,
       count(*) FILTER (is_being_worked = 't') > 0 AS in_progress
FROM needs WHERE needs_skills OR needs_summary GROUP BY job_link, needs_skills, needs_summary
