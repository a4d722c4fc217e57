WITH latest AS (
    SELECT request_id, named, sent, upper(strip_accents(sent['mrn'])) AS record
    FROM ${readable_requests}
    WHERE change_type = 'INSERT' AND target_table = 'patient' AND record IS NOT NULL
    QUALIFY request_id = max(request_id) OVER (PARTITION BY record)
), matched AS (
    SELECT *, (SELECT min(patient_id) FROM patient WHERE upper(strip_accents(mrn)) = record) AS patient_id FROM latest
), numbered AS (
    SELECT * REPLACE (coalesce(
        patient_id,
        (SELECT coalesce(max(patient_id), 0) FROM patient)
            + row_number() OVER (PARTITION BY patient_id ORDER BY request_id)
    ) AS patient_id)
    FROM matched
)
SELECT patient_id, coalesce(mrn, sent['mrn']) AS mrn,
    if('first_name' IN named, sent['first_name'], first_name) AS first_name,
    if('last_name' IN named, sent['last_name'], last_name) AS last_name,
    if('date_of_birth' IN named, sent['date_of_birth']::DATE, date_of_birth) AS date_of_birth,
    if('sex' IN named, sent['sex'], sex) AS sex,
    if('phone' IN named, sent['phone'], phone) AS phone,
    if('email' IN named, sent['email'], email) AS email,
    if(sent IS NULL, 'UNCHANGED', if(patient.patient_id IS NULL, 'INSERTED', 'UPDATED')) AS outcome
FROM patient FULL JOIN numbered USING (patient_id)
