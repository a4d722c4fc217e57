SELECT patient_id, sum(total_amount) AS billed
FROM patient LEFT JOIN clinical_visit USING (patient_id) LEFT JOIN invoice USING (visit_id)
GROUP BY ALL
