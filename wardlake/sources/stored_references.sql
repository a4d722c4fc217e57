-- Every reference that a stored row holds, with its delete action.
SELECT 'staff_assignment' AS child, 'provider_id' AS column_name, 'provider' AS parent, 'restrict' AS on_delete,
    provider_id AS id FROM ${posting_rows}
UNION ALL SELECT 'staff_assignment', 'department_id', 'department', 'restrict', department_id FROM ${posting_rows}
UNION ALL SELECT 'insurance_coverage', 'patient_id', 'patient', 'cascade', patient_id FROM ${coverage_rows}
UNION ALL SELECT 'clinical_visit', 'patient_id', 'patient', 'restrict', patient_id FROM clinical_visit
UNION ALL SELECT 'clinical_visit', 'provider_id', 'provider', 'restrict', provider_id FROM clinical_visit
UNION ALL SELECT 'clinical_visit', 'department_id', 'department', 'restrict', department_id FROM clinical_visit
UNION ALL SELECT 'visit_vitals', 'visit_id', 'clinical_visit', 'cascade', visit_id FROM visit_vitals
UNION ALL SELECT 'visit_diagnosis', 'visit_id', 'clinical_visit', 'cascade', visit_id FROM visit_diagnosis
UNION ALL SELECT 'visit_diagnosis', 'diagnosis_id', 'diagnosis', 'restrict', diagnosis_id FROM visit_diagnosis
UNION ALL SELECT 'visit_procedure', 'visit_id', 'clinical_visit', 'cascade', visit_id FROM visit_procedure
UNION ALL SELECT 'visit_procedure', 'procedure_id', 'procedure_master', 'restrict', procedure_id FROM visit_procedure
UNION ALL SELECT 'invoice', 'visit_id', 'clinical_visit', 'restrict', visit_id FROM invoice
UNION ALL SELECT 'invoice_line', 'invoice_id', 'invoice', 'cascade', invoice_id FROM invoice_line
UNION ALL SELECT 'invoice_line', 'procedure_id', 'procedure_master', 'set null', procedure_id FROM invoice_line
