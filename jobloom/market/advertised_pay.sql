SELECT job_link, pay_unit, yearly_low, yearly_high FROM link_pay
