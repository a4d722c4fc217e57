WITH visits AS (
    SELECT visit_id, name AS department_name FROM clinical_visit JOIN department USING (department_id)
), money AS (
    SELECT department_name, count(*) AS invoices, sum(total_amount) AS total_billed, sum(paid_amount) AS total_paid,
        sum(total_amount - paid_amount) AS owed
    FROM invoice JOIN visits USING (visit_id)
    GROUP BY ALL
)
SELECT department_name, total_visits, coalesce(invoices, 0) AS total_invoices, total_billed, total_paid,
    owed AS total_outstanding,
    if(owed > 200, 'HIGH_OUTSTANDING', if(owed >= 1, 'MEDIUM_OUTSTANDING', 'LOW_OR_NONE')) AS outstanding_risk
FROM (SELECT department_name, count(*) AS total_visits FROM visits GROUP BY ALL)
LEFT JOIN money USING (department_name)
WHERE total_visits >= 2
