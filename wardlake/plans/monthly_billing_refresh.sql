WITH refreshed AS (
    SELECT name AS department_name, strftime(visit_start, '%Y-%m') AS billing_month, count(*) AS total_invoices,
        sum(total_amount) AS total_billed_amount, sum(paid_amount) AS total_paid_amount
    FROM ${invoice_change_merge} JOIN clinical_visit USING (visit_id) JOIN department USING (department_id)
    GROUP BY ALL
)
SELECT *, true AS changed FROM (FROM refreshed EXCEPT FROM ${department_monthly_billing})
UNION ALL
SELECT *, false FROM (FROM refreshed INTERSECT FROM ${department_monthly_billing})
