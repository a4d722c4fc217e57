SELECT request_id, target_table, column_name, fault, literal AS raw_value FROM ${request_cells} WHERE fault IS NOT NULL
UNION ALL
SELECT request_id, target_table, 'payload', 'MALFORMED', payload
FROM ${distinct_requests}
WHERE malformed AND change_type IN ('INSERT', 'UPDATE') AND target_table IN (
    'department', 'provider', 'patient', 'clinical_visit', 'visit_vitals', 'diagnosis', 'visit_diagnosis',
    'procedure_master', 'visit_procedure', 'invoice', 'invoice_line'
)
