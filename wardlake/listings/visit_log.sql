SELECT visit_id, patient_id, visit_start AS visit_date, chief_complaint AS reason,
    date_diff('second', visit_start, visit_end) / 60 AS minutes
FROM clinical_visit
