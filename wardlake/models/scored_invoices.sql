SELECT invoice_id, (paid_amount >= total_amount AND paid_at <= issued_at + INTERVAL 90 DAYS) IS NOT TRUE AS unpaid
FROM ${standing_invoices}
WHERE total_amount > 0 AND issued_at >= '2025-04-01' AND issued_at < '2026-01-01'
