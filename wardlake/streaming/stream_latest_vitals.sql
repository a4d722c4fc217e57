WITH readings AS (
    SELECT DISTINCT patient_id, visit_id, recorded_at, systolic_bp, diastolic_bp
    FROM visit_vitals JOIN clinical_visit USING (visit_id)
    WHERE patient_id IS NOT NULL AND recorded_at IS NOT NULL AND systolic_bp >= 60 AND systolic_bp <= 260
        AND diastolic_bp >= 30 AND diastolic_bp <= least(160, systolic_bp - 1::INT)
)
SELECT patient_id, row_number() OVER w AS n_readings, visit_id, recorded_at, systolic_bp, diastolic_bp,
    count(*) FILTER (systolic_bp >= 140 OR diastolic_bp >= 90) OVER (w ROWS 2 PRECEDING) = 3 AS sustained_high
FROM readings
WINDOW w AS (PARTITION BY patient_id ORDER BY recorded_at, visit_id, systolic_bp, diastolic_bp)
QUALIFY lead(visit_id) OVER w IS NULL
