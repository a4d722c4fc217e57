SELECT patient_id, count(*) AS n_visits,
    count(*) FILTER (upper(strip_accents(visit_type)) = 'EMERGENCY') AS n_emergencies,
    sum((SELECT count(*) FROM visit_procedure WHERE visit_id = v.visit_id))::BIGINT AS procedure_rows,
    greatest(sum((SELECT sum(total_amount) FROM invoice WHERE visit_id = v.visit_id)), 0) AS billed
FROM clinical_visit AS v SEMI JOIN patient USING (patient_id)
GROUP BY patient_id
