SELECT department_id, strftime(visit_start, '%Y-%m') AS visit_month, count(*) AS n_visits,
    count(DISTINCT patient_id) AS patients
FROM clinical_visit JOIN department USING (department_id)
WHERE visit_start IS NOT NULL AND patient_id IS NOT NULL
GROUP BY CUBE (department_id, visit_month)
