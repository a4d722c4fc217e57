SELECT invoice_id, total_amount, count(invoice_line_id) AS line_count,
    coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0) AS line_total, total_amount - line_total AS difference,
    CASE
        WHEN total_amount IS NULL THEN 'NO_TOTAL' WHEN line_count = 0 THEN 'NO_LINES'
        WHEN difference > 0 THEN 'TOTAL_HIGHER' WHEN difference < 0 THEN 'TOTAL_LOWER'
    END AS finding
FROM invoice LEFT JOIN invoice_line USING (invoice_id)
GROUP BY invoice_id, total_amount
HAVING finding IS NOT NULL
