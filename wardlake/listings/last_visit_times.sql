SELECT patient_id, max(visit_start) AS last_visit_start FROM clinical_visit GROUP BY ALL
