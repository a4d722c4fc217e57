WITH aged AS (
    SELECT department_id, total_amount - paid_amount AS balance, DATE '2026-03-31' - issued_at::DATE AS days
    FROM ${standing_invoices} LEFT JOIN clinical_visit USING (visit_id)
    WHERE balance > 0 AND (days IS NULL OR days >= 0)
)
SELECT department_id,
    CASE
        WHEN days IS NULL THEN 'UNDATED' WHEN days > 90 THEN 'OVER_90' WHEN days > 60 THEN 'DAYS_61_90'
        WHEN days > 30 THEN 'DAYS_31_60' ELSE 'DAYS_0_30'
    END AS age_bucket,
    count(*) AS n_invoices, sum(balance) AS outstanding,
    outstanding / sum(outstanding) OVER (PARTITION BY department_id) AS department_share
FROM aged
GROUP BY department_id, age_bucket
