SELECT * FROM clinical_visit WHERE upper(strip_accents(visit_status)) = 'COMPLETED' AND visit_start IS NOT NULL
