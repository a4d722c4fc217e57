SELECT request_id, visit_id, procedure_id, sent['performed_at']::TIMESTAMP AS performed_at,
    sent['quantity']::INT AS quantity, sent['unit_price']::DECIMAL(10, 2) AS unit_price
FROM ${readable_requests}
WHERE change_type = 'INSERT' AND target_table = 'visit_procedure'
