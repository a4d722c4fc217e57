WITH keys AS (
    SELECT parent AS table_name, [id::VARCHAR] AS parts, count(*) AS n_rows FROM ${stored_ids} GROUP BY ALL
    UNION ALL SELECT 'visit_vitals', [visit_id::VARCHAR], count(*) FROM visit_vitals GROUP BY ALL
    UNION ALL SELECT 'visit_diagnosis', [visit_id::VARCHAR, diagnosis_id::VARCHAR], count(*)
        FROM visit_diagnosis GROUP BY ALL
    UNION ALL SELECT 'visit_procedure', [visit_id::VARCHAR, procedure_id::VARCHAR, performed_at::VARCHAR], count(*)
        FROM visit_procedure GROUP BY ALL
    UNION ALL SELECT 'staff_assignment', [provider_id::VARCHAR, department_id::VARCHAR, start_date::VARCHAR], count(*)
        FROM ${posting_rows} GROUP BY ALL
    UNION ALL
    SELECT 'insurance_coverage', [patient_id::VARCHAR, plan_id::VARCHAR, min(member_id), start_date::VARCHAR], count(*)
        FROM ${coverage_rows} GROUP BY patient_id, plan_id, upper(strip_accents(member_id)), start_date
)
SELECT table_name, if(list_count(parts) < len(parts), 'NULL_KEY', 'REPEATED_KEY') AS rule_name,
    array_to_string([coalesce(part, 'NULL') FOR part IN parts], '|') AS row_key, n_rows
FROM keys
WHERE rule_name = 'NULL_KEY' OR n_rows > 1
