SELECT invoice_id, strftime(issued_at, '%Y-%m') AS issue_month, total_amount,
    rank() OVER (PARTITION BY issue_month ORDER BY total_amount DESC NULLS LAST) AS rank_in_month
FROM invoice
