SELECT s.title_input, s.selected_company, (row_number() OVER page)::INT AS place,
       job_title, job_location, job_level, job_type, last_processed_day, job_skills
FROM selections s JOIN found f ON f.title_input = s.title_input AND f.company = s.selected_company
WINDOW page AS (
    PARTITION BY s.title_input, s.selected_company
    ORDER BY job_title NULLS LAST, job_location NULLS LAST, job_level NULLS LAST, job_type NULLS LAST,
         last_processed_day NULLS LAST, job_skills NULLS LAST
)
QUALIFY place <= 100
