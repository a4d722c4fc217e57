SELECT patient_id, patient_name, visit_id, visit_start AS visit_date, systolic_bp, diastolic_bp
FROM visit_vitals JOIN clinical_visit USING (visit_id) JOIN ${patient_labels} USING (patient_id)
