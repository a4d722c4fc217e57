-- One row per well-formed insert or update and column that it could set: the literal sent, its fault,
-- and the literal that an insert ends up with. Columns are listed as name:type[:default], where a
-- number is the length of a text.
WITH lists (target_table, columns) AS (
    VALUES
        ('department', 'dept_code:10 name:120 phone:30'),
        ('provider', 'npi:20 first_name:80 last_name:80 role:30 phone:30 email:120 active:boolean:TRUE'),
        ('patient', 'mrn:30 first_name:80 last_name:80 date_of_birth:date sex:1 phone:30 email:120 created_at:ts:now'),
        ('clinical_visit', 'scheduled_start:ts scheduled_end:ts visit_start:ts visit_end:ts visit_type:30 '
            || 'visit_status:20:COMPLETED chief_complaint:200 notes:text'),
        ('visit_vitals', 'systolic_bp:smallint diastolic_bp:smallint heart_rate_bpm:smallint recorded_at:ts:now'),
        ('diagnosis', 'icd10_code:10 name:200'),
        ('visit_diagnosis', 'diagnosis_role:20:SECONDARY recorded_at:ts:now'),
        ('procedure_master', 'proc_code:12 name:200 category:30 base_price:money:0.00'),
        ('visit_procedure', 'performed_at:ts:now quantity:int:1 unit_price:money:0.00'),
        ('invoice', 'issued_at:ts:now invoice_status:20:OPEN total_amount:money:0.00 paid_amount:money:0.00 '
            || 'paid_at:ts payment_method:20 payer_type:20'),
        ('invoice_line', 'line_type:20:PROCEDURE description:200 quantity:int:1 unit_price:money')
), declared AS (
    SELECT target_table, string_split(unnest(string_split(columns, ' ')), ':') AS part FROM lists
), requests AS MATERIALIZED (
    SELECT * FROM ${distinct_requests} WHERE change_type IN ('INSERT', 'UPDATE') AND NOT malformed
), members AS (
    SELECT request_id, member.key AS column_name, arg_max_null(member.value ->> '$$', member.id) AS literal
    FROM requests, json_each(payload) AS member
    GROUP BY ALL
), cells AS (
    SELECT r.request_id, r.change_type, r.target_table, r.submitted_at, part[1] AS column_name, part[2] AS kind,
        part[3] AS default_value, m.request_id IS NOT NULL AS named, m.literal
    FROM requests AS r
    JOIN declared USING (target_table)
    LEFT JOIN members AS m ON m.request_id = r.request_id AND m.column_name = part[1]
)
SELECT *,
    CASE
        WHEN literal IS NULL OR kind = 'text' THEN NULL
        WHEN try_cast(kind AS INT) IS NOT NULL THEN if(length(literal) > try_cast(kind AS INT), 'TOO_LONG', NULL)
        WHEN kind = 'boolean' THEN if(lower(literal) IN ('true', 'false'), NULL, 'BAD_FORMAT')
        WHEN kind IN ('smallint', 'int') AND NOT regexp_full_match(literal, '-?[0-9]+') THEN 'BAD_FORMAT'
        WHEN kind = 'smallint' THEN if(try_cast(literal AS SMALLINT) IS NULL, 'OUT_OF_RANGE', NULL)
        WHEN kind = 'int' THEN if(try_cast(literal AS INT) IS NULL, 'OUT_OF_RANGE', NULL)
        WHEN kind = 'money' AND NOT regexp_full_match(literal, '-?[0-9]+(\.[0-9]+)?') THEN 'BAD_FORMAT'
        WHEN kind = 'money' THEN if(abs(try_cast(literal AS DECIMAL(38, 2))) < 100000000, NULL, 'OUT_OF_RANGE')
        WHEN NOT regexp_full_match(literal, '\d{4}-\d\d-\d\d' || if(kind = 'ts', '( \d\d:\d\d(:\d\d)?)?', ''))
            OR try_strptime(literal, ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) IS NULL THEN 'BAD_FORMAT'
    END AS fault,
    CASE WHEN named THEN literal WHEN default_value = 'now' THEN submitted_at::VARCHAR ELSE default_value END AS filled
FROM cells
