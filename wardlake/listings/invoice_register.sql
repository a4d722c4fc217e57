SELECT invoice_id, patient_name, name AS department_name, total_amount
FROM invoice
JOIN clinical_visit USING (visit_id)
JOIN ${patient_labels} USING (patient_id)
JOIN department USING (department_id)
