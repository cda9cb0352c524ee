WITH asked AS (
    SELECT DISTINCT search_id, title_input, coalesce(selected_company, '') AS chosen FROM title_searches
),
answers AS (
    SELECT title_input, '' AS chosen, count(*) AS jobs, count(DISTINCT company) AS companies
    FROM found GROUP BY title_input
    UNION ALL
    SELECT title_input, company, count(*), 1 FROM found WHERE company <> '' GROUP BY title_input, company
)
SELECT search_id, coalesce(jobs, 0) AS job_count, coalesce(companies, 0) AS company_count
FROM asked LEFT JOIN answers USING (title_input, chosen)
