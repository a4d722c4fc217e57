WITH events AS (
    SELECT patient_id, upper(strip_accents(category)) AS stage, performed_at
    FROM visit_procedure
    JOIN procedure_master USING (procedure_id)
    JOIN clinical_visit USING (visit_id)
    SEMI JOIN patient USING (patient_id)
), times AS (
    SELECT patient_id, min(performed_at) FILTER (stage = 'CONSULT') AS consult_at,
        list(performed_at) FILTER (stage = 'ECG') AS ecgs, list(performed_at) FILTER (stage = 'ECHO') AS echoes,
        list(performed_at) FILTER (stage = 'STRESS_TEST') AS stress_tests
    FROM events
    GROUP BY patient_id
), to_ecg AS (
    SELECT *, list_min([t FOR t IN ecgs IF t > consult_at]) AS ecg_at FROM times WHERE consult_at IS NOT NULL
), to_echo AS (
    SELECT *, list_min([t FOR t IN echoes IF t > ecg_at]) AS echo_at FROM to_ecg
)
SELECT patient_id, consult_at, ecg_at, echo_at, list_min([t FOR t IN stress_tests IF t > echo_at]) AS stress_test_at,
    list_count([consult_at, ecg_at, echo_at, stress_test_at]) AS stages_reached
FROM to_echo
