WITH visits AS (
    SELECT *, year(visit_start) AS visit_year FROM ${completed_visits} SEMI JOIN patient USING (patient_id)
), cases AS (
    SELECT DISTINCT patient_id, visit_year, diagnosis_id, icd10_code,
        min(visit_year) OVER (PARTITION BY patient_id, diagnosis_id) AS first_year
    FROM visits JOIN ${confirmed_diagnoses} USING (visit_id)
)
SELECT visit_year, diagnosis_id, icd10_code, count(*) AS n_patients, count(*) FILTER (visit_year = first_year) AS n_new,
    count(*) / (SELECT count(DISTINCT patient_id) FROM visits WHERE visit_year = cases.visit_year) AS prevalence
FROM cases
GROUP BY visit_year, diagnosis_id, icd10_code
