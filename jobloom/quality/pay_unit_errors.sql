SELECT job_link, pay_unit, (yearly_low + yearly_high) / 2 AS stated_pay,
       CASE pay_unit WHEN 'hour' THEN stated_pay / 2080 ELSE stated_pay * 2080 END AS corrected_pay
FROM link_pay WHERE stated_pay NOT BETWEEN 5000 AND 1000000 AND corrected_pay BETWEEN 5000 AND 1000000
