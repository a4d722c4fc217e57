SELECT visit_id, strftime(visit_start, '%Y-%m') AS visit_month FROM clinical_visit
