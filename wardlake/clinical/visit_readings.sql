-- The one blood pressure of each dated visit of a stored patient.
SELECT visit_id, patient_id, visit_start, visit_start::DATE AS day, systolic_bp, diastolic_bp
FROM visit_vitals JOIN clinical_visit USING (visit_id) SEMI JOIN patient USING (patient_id)
WHERE visit_start IS NOT NULL AND systolic_bp >= 60 AND systolic_bp <= 260
    AND diastolic_bp >= 30 AND diastolic_bp <= least(160, systolic_bp - 1::INT)
QUALIFY row_number() OVER (
    PARTITION BY visit_id ORDER BY recorded_at DESC NULLS LAST, systolic_bp DESC, diastolic_bp DESC
) = 1
