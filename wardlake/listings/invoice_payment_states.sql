SELECT invoice_id, invoice_status,
    CASE
        WHEN paid_amount IS NULL OR total_amount IS NULL THEN 'UNKNOWN'
        WHEN paid_amount > total_amount THEN 'OVERPAID'
        WHEN paid_amount = total_amount THEN 'PAID'
        WHEN paid_amount > 0 THEN 'PARTIALLY_PAID'
        ELSE 'OPEN'
    END AS payment_state
FROM invoice
