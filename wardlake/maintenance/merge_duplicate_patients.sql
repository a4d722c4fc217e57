WITH holdings AS (
    SELECT patient_id, upper(strip_accents(mrn)) AS record, coalesce(len(coverages), 0) AS coverages_moved,
        (SELECT count(*) FROM clinical_visit AS v WHERE v.patient_id = patient.patient_id) AS visits_moved
    FROM patient
    WHERE mrn <> ''
)
SELECT patient_id, min(patient_id) OVER (PARTITION BY record) AS survivor_id, visits_moved, coverages_moved,
    (sum(visits_moved) OVER (PARTITION BY record))::BIGINT AS survivor_visits
FROM holdings
QUALIFY patient_id <> survivor_id
