-- The job's second pass makes its counts exact.
SELECT table_name, column_name, key_value,
    (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS n_values, count(*) AS approx_count
FROM (
    SELECT 'clinical_visit', 'patient_id', patient_id FROM clinical_visit
    UNION ALL SELECT 'clinical_visit', 'provider_id', provider_id FROM clinical_visit
    UNION ALL SELECT 'visit_diagnosis', 'diagnosis_id', diagnosis_id FROM visit_diagnosis
    UNION ALL SELECT 'visit_procedure', 'procedure_id', procedure_id FROM visit_procedure
) AS keys (table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY 100 * approx_count >= n_values
