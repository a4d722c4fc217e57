WITH performed AS (
    SELECT visit_id, procedure_id, sum(quantity)::BIGINT AS n FROM (SELECT DISTINCT * FROM visit_procedure)
    WHERE quantity > 0 GROUP BY ALL
), billed AS (
    SELECT visit_id, procedure_id, sum(quantity)::BIGINT AS n
    FROM invoice_line JOIN ${standing_invoices} USING (invoice_id)
    WHERE quantity > 0 GROUP BY ALL
)
SELECT visit_id, procedure_id, coalesce(performed.n, 0) AS performed_quantity, coalesce(billed.n, 0) AS billed_quantity,
    CASE
        WHEN billed.n IS NULL THEN 'UNBILLED' WHEN performed.n IS NULL THEN 'NOT_PERFORMED'
        WHEN billed.n < performed.n THEN 'UNDERBILLED' ELSE 'OVERBILLED'
    END AS finding
FROM performed FULL JOIN billed USING (visit_id, procedure_id)
WHERE visit_id IS NOT NULL AND procedure_id IS NOT NULL AND performed.n IS DISTINCT FROM billed.n
