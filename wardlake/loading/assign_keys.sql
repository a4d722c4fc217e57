SELECT request_id, target_table,
    coalesce(highest, 0) + row_number() OVER (PARTITION BY target_table ORDER BY request_id) AS assigned_id
FROM ${distinct_requests}
LEFT JOIN (SELECT parent AS target_table, max(id) AS highest FROM ${stored_ids} GROUP BY ALL) USING (target_table)
WHERE change_type = 'INSERT' AND target_table IN (
    'department', 'provider', 'patient', 'clinical_visit', 'diagnosis', 'procedure_master', 'invoice', 'invoice_line'
)
