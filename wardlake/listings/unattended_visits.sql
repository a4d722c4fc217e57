SELECT visit_id, patient_id, scheduled_start, visit_status
FROM clinical_visit
WHERE upper(strip_accents(visit_status)) IN ('CANCELLED', 'NO_SHOW')
