WITH codes AS (
    SELECT 'provider' AS table_name, 'ck_provider_role' AS rule_name, provider_id AS row_id, role AS code FROM provider
    UNION ALL SELECT 'department', 'ck_dept_code', department_id, left(strip_accents(dept_code), 4) FROM department
    UNION ALL SELECT 'patient', 'ck_patient_sex', patient_id, sex FROM patient
    UNION ALL SELECT 'insurance_coverage', 'ck_plan_type', patient_id, plan_type FROM ${coverage_rows}
    UNION ALL SELECT 'clinical_visit', 'ck_visit_type', visit_id, visit_type FROM clinical_visit
    UNION ALL SELECT 'clinical_visit', 'ck_visit_status', visit_id, visit_status FROM clinical_visit
    UNION ALL SELECT 'visit_diagnosis', 'ck_diagnosis_role', visit_id, diagnosis_role FROM visit_diagnosis
    UNION ALL SELECT 'procedure_master', 'ck_proc_category', procedure_id, category FROM procedure_master
    UNION ALL SELECT 'invoice', 'ck_invoice_status', invoice_id, invoice_status FROM invoice
    UNION ALL SELECT 'invoice', 'ck_payment_method', invoice_id, payment_method FROM invoice
    UNION ALL SELECT 'invoice', 'ck_payer_type', invoice_id, payer_type FROM invoice
    UNION ALL SELECT 'invoice_line', 'ck_line_type', invoice_line_id, line_type FROM invoice_line
), lists (rule_name, allowed) AS (
    -- The codes that each rule allows.
    VALUES
        ('ck_dept_code', ['BHC-']),
        ('ck_provider_role', ['CARDIOLOGIST', 'NURSE', 'TECH', 'ADMIN']),
        ('ck_patient_sex', ['M', 'F', 'O']),
        ('ck_plan_type', ['PUBLIC', 'PRIVATE', 'SELF_PAY']),
        ('ck_visit_type', ['OUTPATIENT', 'EMERGENCY', 'TELEHEALTH']),
        ('ck_visit_status', ['BOOKED', 'CANCELLED', 'NO_SHOW', 'IN_PROGRESS', 'COMPLETED']),
        ('ck_diagnosis_role', ['PRIMARY', 'SECONDARY', 'RULE_OUT']),
        ('ck_proc_category', ['CONSULT', 'ECG', 'ECHO', 'STRESS_TEST', 'HOLTER', 'OTHER']),
        ('ck_invoice_status', ['OPEN', 'PARTIALLY_PAID', 'PAID', 'VOID']),
        ('ck_payment_method', ['CASH', 'CARD', 'BANK_TRANSFER', 'ONLINE']),
        ('ck_payer_type', ['PATIENT', 'INSURER']),
        ('ck_line_type', ['PROCEDURE', 'OTHER'])
)
SELECT table_name, rule_name, row_id, count(*) AS n_rows
FROM codes JOIN lists USING (rule_name)
WHERE NOT list_contains(allowed, upper(strip_accents(code)))
GROUP BY ALL
