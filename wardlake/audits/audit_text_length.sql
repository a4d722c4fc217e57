SELECT table_name, column_name, row_id, count(*) AS n_rows, max(length(text)) AS longest
FROM ${declared_cells}
WHERE length(text) > CASE
    WHEN column_name = 'sex' THEN 1
    WHEN column_name IN ('dept_code', 'icd10_code') THEN 10
    WHEN column_name = 'proc_code' THEN 12
    WHEN column_name IN (
        'npi', 'visit_status', 'diagnosis_role', 'invoice_status', 'payment_method', 'payer_type', 'line_type'
    ) THEN 20
    WHEN column_name IN ('phone', 'role', 'mrn', 'plan_type', 'visit_type', 'category') THEN 30
    WHEN column_name = 'member_id' THEN 60
    WHEN column_name IN ('first_name', 'last_name') THEN 80
    WHEN column_name IN ('email', 'payer_name', 'plan_name') THEN 120
    WHEN column_name = 'name' AND table_name = 'department' THEN 120
    WHEN column_name IN ('name', 'chief_complaint', 'description') THEN 200
END
GROUP BY ALL
