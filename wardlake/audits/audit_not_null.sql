SELECT table_name, column_name, row_id, count(*) AS n_rows
FROM ${declared_cells}
WHERE text IS NULL
    AND NOT (table_name = 'invoice_line' AND column_name = 'procedure_id')
    AND column_name NOT IN (
        'phone', 'email', 'assignments', 'coverages', 'end_date', 'scheduled_start', 'scheduled_end', 'visit_end',
        'chief_complaint', 'notes', 'systolic_bp', 'diastolic_bp', 'heart_rate_bpm', 'paid_at', 'payment_method',
        'payer_type'
    )
GROUP BY ALL
