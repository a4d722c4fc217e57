WITH updates AS (
    SELECT * FROM ${readable_requests} WHERE change_type = 'UPDATE' AND target_table = 'invoice'
), settings AS (
    SELECT invoice_id, name, arg_max_null(sent[name], request_id) AS literal
    FROM (SELECT *, unnest(named) AS name FROM updates)
    GROUP BY ALL
), patches AS (
    SELECT invoice_id, map(list(name), list(literal)) AS patch FROM settings GROUP BY ALL
)
SELECT invoice_id, visit_id,
    if('issued_at' IN patch, patch['issued_at']::TIMESTAMP, issued_at) AS issued_at,
    if('invoice_status' IN patch, patch['invoice_status'], invoice_status) AS invoice_status,
    if('total_amount' IN patch, patch['total_amount']::DECIMAL(10, 2), total_amount) AS total_amount,
    if('paid_amount' IN patch, patch['paid_amount']::DECIMAL(10, 2), paid_amount) AS paid_amount,
    if('paid_at' IN patch, patch['paid_at']::TIMESTAMP, paid_at) AS paid_at,
    if('payment_method' IN patch, patch['payment_method'], payment_method) AS payment_method,
    if('payer_type' IN patch, patch['payer_type'], payer_type) AS payer_type,
    (SELECT count(*) FROM updates WHERE updates.invoice_id = invoice.invoice_id) AS updates_applied
FROM invoice
LEFT JOIN patches USING (invoice_id)
ANTI JOIN (FROM change_request WHERE change_type = 'DELETE' AND target_table = 'invoice') USING (invoice_id)
