SELECT visit_id, patient_id, visit_start, systolic_bp,
    systolic_bp - lag(systolic_bp) OVER in_order AS systolic_change,
    day - lag(day) OVER in_order AS days_since_previous,
    count(*) OVER recent AS readings_180d, avg(systolic_bp) OVER recent AS mean_systolic_180d
FROM ${visit_readings}
WINDOW in_order AS (PARTITION BY patient_id ORDER BY visit_start, visit_id),
    recent AS (PARTITION BY patient_id ORDER BY day RANGE BETWEEN INTERVAL 179 DAYS PRECEDING AND CURRENT ROW)
