WITH cases AS (
    SELECT patient_id, diagnosis_id, count(*) OVER (PARTITION BY diagnosis_id) AS patients
    FROM clinical_visit JOIN ${confirmed_diagnoses} USING (visit_id) SEMI JOIN patient USING (patient_id)
    GROUP BY patient_id, diagnosis_id
)
SELECT a.diagnosis_id AS diagnosis_a, b.diagnosis_id AS diagnosis_b, a.patients AS patients_a, b.patients AS patients_b,
    count(*) AS patients_both,
    count(*) * (SELECT count(DISTINCT patient_id) FROM cases) / (a.patients * b.patients) AS lift
FROM cases AS a JOIN cases AS b ON a.patient_id = b.patient_id AND a.diagnosis_id < b.diagnosis_id
GROUP BY 1, 2, 3, 4
HAVING patients_both >= 5
