SELECT count(*) AS company_total FROM searched WHERE company = 'O''Varrel Staffing'
