SELECT patient_id, mrn, patient_name, icd10_code, name AS diagnosis_name, visit_start AS diagnosis_date
FROM ${most_recent_visits}
JOIN ${patient_labels} USING (patient_id)
JOIN visit_diagnosis USING (visit_id)
JOIN diagnosis USING (diagnosis_id)
