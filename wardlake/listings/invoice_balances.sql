SELECT invoice_id, total_amount - paid_amount AS balance FROM invoice
