SELECT patient_id, count(patient_id) AS n_visits FROM clinical_visit GROUP BY ALL HAVING n_visits >= 3
