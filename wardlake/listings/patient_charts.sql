SELECT patient_id, visit_id, diagnosis_id, icd10_code
FROM patient
LEFT JOIN clinical_visit USING (patient_id)
LEFT JOIN visit_diagnosis USING (visit_id)
LEFT JOIN diagnosis USING (diagnosis_id)
