-- Every value of every raw table as text, under the row's first column.
WITH cells AS (
    SELECT 'department' AS table_name, department_id AS row_id, to_json(t) AS fields FROM department AS t
    UNION ALL SELECT 'provider', provider_id, to_json(t) FROM provider AS t
    UNION ALL SELECT 'staff_assignment', provider_id, to_json(t) FROM ${posting_rows} AS t
    UNION ALL SELECT 'patient', patient_id, to_json(t) FROM patient AS t
    UNION ALL SELECT 'insurance_coverage', patient_id, to_json(t) FROM ${coverage_rows} AS t
    UNION ALL SELECT 'clinical_visit', visit_id, to_json(t) FROM clinical_visit AS t
    UNION ALL SELECT 'visit_vitals', visit_id, to_json(t) FROM visit_vitals AS t
    UNION ALL SELECT 'diagnosis', diagnosis_id, to_json(t) FROM diagnosis AS t
    UNION ALL SELECT 'visit_diagnosis', visit_id, to_json(t) FROM visit_diagnosis AS t
    UNION ALL SELECT 'procedure_master', procedure_id, to_json(t) FROM procedure_master AS t
    UNION ALL SELECT 'visit_procedure', visit_id, to_json(t) FROM visit_procedure AS t
    UNION ALL SELECT 'invoice', invoice_id, to_json(t) FROM invoice AS t
    UNION ALL SELECT 'invoice_line', invoice_line_id, to_json(t) FROM invoice_line AS t
)
SELECT table_name, row_id, column_name, fields ->> column_name AS text
FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM cells)
