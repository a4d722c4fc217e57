WITH durations AS (
    SELECT department_id, (paid_amount >= total_amount AND paid_at::DATE <= DATE '2026-03-31') IS TRUE AS settled,
        greatest(if(settled, paid_at::DATE, DATE '2026-03-31') - issued_at::DATE, 0) AS days
    FROM ${standing_invoices} JOIN clinical_visit USING (visit_id) JOIN department USING (department_id)
    WHERE total_amount > 0 AND issued_at::DATE <= DATE '2026-03-31'
        AND (paid_amount >= total_amount AND paid_at IS NULL) IS NOT TRUE
), steps AS (
    SELECT s.department_id, s.days AS days_since_issue, count(*) AS n_at_risk,
        count(*) FILTER (d.settled AND d.days = s.days) AS n_settled
    FROM (SELECT DISTINCT department_id, days FROM durations WHERE settled) AS s
    JOIN durations AS d ON d.department_id = s.department_id AND d.days >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - n_settled / n_at_risk) OVER (PARTITION BY department_id ORDER BY days_since_issue) AS unpaid_share
FROM steps
