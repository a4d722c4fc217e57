SELECT * FROM ${department_monthly_billing}
