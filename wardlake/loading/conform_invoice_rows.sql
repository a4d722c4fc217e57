SELECT request_id, visit_id, sent['issued_at']::TIMESTAMP AS issued_at, sent['invoice_status'] AS invoice_status,
    sent['total_amount']::DECIMAL(10, 2) AS total_amount, sent['paid_amount']::DECIMAL(10, 2) AS paid_amount,
    sent['paid_at']::TIMESTAMP AS paid_at, sent['payment_method'] AS payment_method, sent['payer_type'] AS payer_type
FROM ${readable_requests}
WHERE change_type = 'INSERT' AND target_table = 'invoice'
