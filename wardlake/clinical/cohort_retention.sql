WITH visits AS (
    SELECT patient_id, strftime(min(visit_start) OVER w, '%Y-%m') AS cohort_month,
        date_diff('month', min(visit_start) OVER w, visit_start) AS months_since
    FROM ${completed_visits} SEMI JOIN patient USING (patient_id)
    WINDOW w AS (PARTITION BY patient_id)
)
SELECT *, active_patients / cohort_size AS retention
FROM (SELECT cohort_month, months_since, count(DISTINCT patient_id) AS active_patients FROM visits GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
