SELECT department_id, count(DISTINCT patient_id) AS n_patients, count(DISTINCT provider_id) AS n_providers
FROM clinical_visit
GROUP BY ALL
