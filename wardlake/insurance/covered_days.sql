-- Every day up to 2026-03-31 on which a plan covers a patient.
SELECT DISTINCT patient_id, plan_id,
    unnest(generate_series(start_date, least(end_date, DATE '2026-03-31'), INTERVAL 1 DAY))::DATE AS day
FROM ${coverage_rows}
WHERE plan_id IS NOT NULL
