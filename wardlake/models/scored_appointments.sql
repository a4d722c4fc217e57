SELECT visit_id, upper(strip_accents(visit_status)) = 'NO_SHOW' AS no_show
FROM clinical_visit
WHERE scheduled_start >= '2025-07-01' AND upper(strip_accents(visit_status)) IN ('NO_SHOW', 'COMPLETED')
