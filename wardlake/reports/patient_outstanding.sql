SELECT patient_id, mrn, patient_name, sum(total_amount - paid_amount) AS total_outstanding,
    count(DISTINCT visit_id) AS visit_count
FROM clinical_visit JOIN ${patient_labels} USING (patient_id) LEFT JOIN invoice USING (visit_id)
GROUP BY ALL
HAVING total_outstanding > 100
