SELECT * REPLACE (if(abs(slope_per_year) < 0.000001, 0, slope_per_year) AS slope_per_year)
FROM (
    SELECT patient_id, count(*) AS n_readings, min(day) AS first_day, max(day) AS last_day,
        avg(systolic_bp) AS mean_systolic, regr_slope(systolic_bp, day - DATE '2023-01-01') * 365.25 AS slope_per_year
    FROM ${visit_readings}
    GROUP BY patient_id
)
WHERE n_readings >= 3 AND last_day - first_day >= 30
