SELECT visit_id, visit_start, visit_status FROM clinical_visit WHERE visit_start IS NOT NULL AND visit_end IS NULL
