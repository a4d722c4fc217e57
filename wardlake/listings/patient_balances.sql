SELECT patient_id, mrn, sum(total_amount - paid_amount) AS total_outstanding
FROM patient LEFT JOIN clinical_visit USING (patient_id) LEFT JOIN invoice USING (visit_id)
GROUP BY ALL
