WITH last_readings AS (
    SELECT *, year(visit_start) AS visit_year FROM ${visit_readings}
    QUALIFY row_number() OVER (PARTITION BY patient_id, visit_year ORDER BY visit_start DESC, visit_id DESC) = 1
)
SELECT visit_year,
    if(year(date_of_birth) <= visit_year, least((visit_year - year(date_of_birth)) // 10 * 10, 90), NULL) AS age_band,
    if(upper(strip_accents(sex)) IN ('M', 'F', 'O'), upper(strip_accents(sex)), 'UNKNOWN') AS sex,
    count(*) AS n_patients, count(*) FILTER (systolic_bp < 140 AND diastolic_bp < 90) AS n_controlled,
    n_controlled / n_patients AS control_rate
FROM last_readings JOIN patient USING (patient_id)
GROUP BY 1, 2, 3
