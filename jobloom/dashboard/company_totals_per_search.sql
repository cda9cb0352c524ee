SELECT s.title_input, s.selected_company, count(f.job_link) AS job_count
FROM selections s LEFT JOIN found f ON f.title_input = s.title_input AND f.company = s.selected_company
GROUP BY s.title_input, s.selected_company
