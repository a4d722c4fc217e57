SELECT invoice_id, issued_at, total_amount - paid_amount AS balance FROM invoice WHERE balance > 0
