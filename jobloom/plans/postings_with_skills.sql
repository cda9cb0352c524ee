SELECT * FROM prepared JOIN posting_skills USING (job_link)
