WITH events AS (
    SELECT patient_id, 0 AS step, created_at AS valid_from, [last_name] AS last_name, [phone] AS phone, [email] AS email
    FROM patient
    UNION ALL
    SELECT patient_id, row_number() OVER (ORDER BY submitted_at, request_id), submitted_at,
        if('last_name' IN named, [sent['last_name']], NULL),
        if('phone' IN named, [sent['phone']], NULL),
        if('email' IN named, [sent['email']], NULL)
    FROM ${readable_requests} SEMI JOIN patient USING (patient_id)
    WHERE change_type = 'UPDATE' AND target_table = 'patient'
), states AS (
    SELECT patient_id, step, valid_from,
        last_value(last_name IGNORE NULLS) OVER w || last_value(phone IGNORE NULLS) OVER w
            || last_value(email IGNORE NULLS) OVER w AS contact
    FROM events
    WINDOW w AS (PARTITION BY patient_id ORDER BY step)
), changes AS (
    FROM states QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY patient_id ORDER BY step)
)
SELECT patient_id, row_number() OVER w AS version_no, contact[1] AS last_name, contact[2] AS phone, contact[3] AS email,
    valid_from, lead(valid_from) OVER w AS valid_to, lead(step) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY patient_id ORDER BY step)
