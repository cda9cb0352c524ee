SELECT title_input,
       (row_number() OVER (PARTITION BY title_input ORDER BY count(*) DESC, company NULLS LAST))::INT
           AS place,
       company, count(*) AS job_count
FROM found GROUP BY title_input, company QUALIFY place <= 25
