SELECT strftime(processed_at, '%Y-%m-%d') AS last_processed_day,
       count(*) FILTER (delivery_day IS NULL) AS rows_before, count(*) AS rows_after,
       coalesce(last_processed_day BETWEEN '2024-01-15' AND '2024-01-21', false) AS rebuilt
FROM observations JOIN posting_skills USING (job_link) JOIN posting_summaries USING (job_link)
WHERE delivery_day IS NULL OR processed_at::DATE BETWEEN DATE '2024-01-15' AND DATE '2024-01-21'
GROUP BY last_processed_day
