SELECT place, company FROM searched_companies
