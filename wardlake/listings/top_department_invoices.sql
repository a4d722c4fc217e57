SELECT department_id, invoice_id, total_amount,
    rank() OVER (PARTITION BY department_id ORDER BY total_amount DESC NULLS LAST) AS rank_in_department
FROM invoice JOIN clinical_visit USING (visit_id)
QUALIFY rank_in_department <= 3
