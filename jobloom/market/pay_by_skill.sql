SELECT skill, count(*) AS link_count, median((yearly_low + yearly_high) / 2) AS median_pay
FROM link_pay JOIN link_skills USING (job_link) GROUP BY skill HAVING count(*) >= 5
