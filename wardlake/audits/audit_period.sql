SELECT table_name, rule_name, row_id, count(*) AS n_rows
FROM (
    SELECT 'staff_assignment', 'ck_staff_assignment_dates', provider_id FROM ${posting_rows} WHERE end_date < start_date
    UNION ALL
    SELECT 'insurance_coverage', 'ck_coverage_dates', patient_id FROM ${coverage_rows} WHERE end_date < start_date
    UNION ALL
    SELECT 'clinical_visit', 'ck_visit_time', visit_id FROM clinical_visit WHERE visit_end < visit_start
    UNION ALL
    SELECT 'clinical_visit', 'ck_scheduled_time', visit_id FROM clinical_visit
    WHERE list_count([scheduled_start, scheduled_end]) = 1 OR scheduled_end <= scheduled_start
) AS violations (table_name, rule_name, row_id)
GROUP BY ALL
