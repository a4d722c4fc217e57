SELECT table_name, rule_name, row_id, count(*) AS n_rows
FROM (
    SELECT 'visit_vitals', 'ck_bp', visit_id FROM visit_vitals
    WHERE systolic_bp < 60 OR systolic_bp > 260 OR diastolic_bp < 30 OR diastolic_bp > 160
        OR systolic_bp <= diastolic_bp
    UNION ALL
    SELECT 'invoice', 'ck_invoice_paid', invoice_id FROM invoice WHERE paid_amount < 0 OR paid_amount > total_amount
) AS violations (table_name, rule_name, row_id)
GROUP BY ALL
