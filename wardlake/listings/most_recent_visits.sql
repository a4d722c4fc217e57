SELECT patient_id, visit_start, visit_id
FROM clinical_visit
WHERE patient_id IS NOT NULL
QUALIFY visit_start = max(visit_start) OVER (PARTITION BY patient_id)
