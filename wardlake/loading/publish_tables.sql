SELECT 'department' AS table_name, count(*) AS row_count FROM department
UNION ALL SELECT 'provider', count(*) FROM provider
UNION ALL SELECT 'staff_assignment', count(*) FROM ${posting_rows}
UNION ALL SELECT 'patient', count(*) FROM patient
UNION ALL SELECT 'insurance_coverage', count(*) FROM ${coverage_rows}
UNION ALL SELECT 'clinical_visit', count(*) FROM clinical_visit
UNION ALL SELECT 'visit_vitals', count(*) FROM visit_vitals
UNION ALL SELECT 'diagnosis', count(*) FROM diagnosis
UNION ALL SELECT 'visit_diagnosis', count(*) FROM visit_diagnosis
UNION ALL SELECT 'procedure_master', count(*) FROM procedure_master
UNION ALL SELECT 'visit_procedure', count(*) FROM visit_procedure
UNION ALL SELECT 'invoice', count(*) FROM invoice
UNION ALL SELECT 'invoice_line', count(*) FROM invoice_line
