SELECT patient_id, sum(total_amount - paid_amount) AS total_outstanding,
    count(*) FILTER (total_amount > paid_amount) AS unpaid_invoices
FROM ${invoice_change_merge} JOIN clinical_visit USING (visit_id) SEMI JOIN patient USING (patient_id)
GROUP BY patient_id
HAVING total_outstanding > 100
