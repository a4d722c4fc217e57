SELECT visit_id,
    first(plan_id ORDER BY is_primary IS TRUE DESC, start_date DESC, plan_id) AS plan_id,
    first(start_date ORDER BY is_primary IS TRUE DESC, start_date DESC) AS coverage_start,
    count(DISTINCT plan_id) AS plans_in_force, count(DISTINCT plan_id) FILTER (is_primary) > 1 AS primary_conflict
FROM clinical_visit AS v
LEFT JOIN ${coverage_rows} AS c
    ON c.patient_id = v.patient_id AND plan_id IS NOT NULL AND start_date <= visit_start::DATE
    AND (end_date IS NULL OR visit_start::DATE <= end_date)
GROUP BY visit_id
