SELECT * FROM prepared JOIN posting_summaries USING (job_link)
