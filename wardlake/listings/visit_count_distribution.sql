SELECT n_visits, count(*) AS n_patients
FROM (SELECT count(*) AS n_visits FROM clinical_visit WHERE patient_id IS NOT NULL GROUP BY patient_id)
GROUP BY ALL
