SELECT visit_id, diagnosis_id, icd10_code
FROM visit_diagnosis JOIN diagnosis USING (diagnosis_id)
WHERE upper(strip_accents(diagnosis_role)) IS DISTINCT FROM 'RULE_OUT'
