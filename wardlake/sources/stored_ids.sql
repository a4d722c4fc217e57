-- The own id of every stored row.
SELECT 'department' AS parent, department_id AS id FROM department
UNION ALL SELECT 'provider', provider_id FROM provider
UNION ALL SELECT 'patient', patient_id FROM patient
UNION ALL SELECT 'clinical_visit', visit_id FROM clinical_visit
UNION ALL SELECT 'diagnosis', diagnosis_id FROM diagnosis
UNION ALL SELECT 'procedure_master', procedure_id FROM procedure_master
UNION ALL SELECT 'invoice', invoice_id FROM invoice
UNION ALL SELECT 'invoice_line', invoice_line_id FROM invoice_line
