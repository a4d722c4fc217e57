SELECT invoice_id, total_amount, paid_amount FROM invoice WHERE total_amount >= 500 AND paid_amount < total_amount
