SELECT table_name, rule_name, row_id, count(*) AS n_rows
FROM (
    SELECT 'visit_vitals', 'ck_hr', visit_id FROM visit_vitals WHERE heart_rate_bpm < 20 OR heart_rate_bpm > 250
    UNION ALL SELECT 'procedure_master', 'ck_proc_base_price', procedure_id FROM procedure_master WHERE base_price < 0
    UNION ALL SELECT 'visit_procedure', 'ck_visit_proc_qty', visit_id FROM visit_procedure WHERE quantity <= 0
    UNION ALL SELECT 'visit_procedure', 'ck_visit_proc_price', visit_id FROM visit_procedure WHERE unit_price < 0
    UNION ALL SELECT 'invoice', 'ck_invoice_total', invoice_id FROM invoice WHERE total_amount < 0
    UNION ALL SELECT 'invoice_line', 'ck_line_qty', invoice_line_id FROM invoice_line WHERE quantity <= 0
    UNION ALL SELECT 'invoice_line', 'ck_line_price', invoice_line_id FROM invoice_line WHERE unit_price < 0
) AS violations (table_name, rule_name, row_id)
GROUP BY ALL
