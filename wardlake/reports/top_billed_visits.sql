SELECT strftime(visit_start, '%Y-%m') AS visit_month, visit_id, patient_name, name AS department_name, total_amount,
    rank() OVER (PARTITION BY visit_month ORDER BY total_amount DESC NULLS LAST) AS bill_rank_in_month
FROM clinical_visit
JOIN department USING (department_id)
JOIN ${patient_labels} USING (patient_id)
JOIN invoice USING (visit_id)
QUALIFY bill_rank_in_month <= 3
