SELECT request_id, patient_id, provider_id, department_id,
    sent['scheduled_start']::TIMESTAMP AS scheduled_start, sent['scheduled_end']::TIMESTAMP AS scheduled_end,
    sent['visit_start']::TIMESTAMP AS visit_start, sent['visit_end']::TIMESTAMP AS visit_end,
    sent['visit_type'] AS visit_type, sent['visit_status'] AS visit_status,
    sent['chief_complaint'] AS chief_complaint, sent['notes'] AS notes
FROM ${readable_requests}
WHERE change_type = 'INSERT' AND target_table = 'clinical_visit'
