SELECT * FROM ${department_monthly_billing} WHERE billing_month BETWEEN '2025-06' AND '2026-02'
