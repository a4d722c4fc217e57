WITH billing AS (
    SELECT department_id, date_trunc('month', visit_start) AS month, sum(total_amount) AS amount
    FROM invoice JOIN clinical_visit USING (visit_id) JOIN department USING (department_id)
    GROUP BY ALL
), calendar AS (
    SELECT department_id,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM billing)) AS month
    FROM department
)
SELECT department_id, strftime(month, '%Y-%m') AS billing_month, coalesce(amount, 0) AS billed,
    billed - lag(billed) OVER w AS month_change,
    if(lag(billed, 12) OVER w > 0, billed / lag(billed, 12) OVER w - 1, NULL) AS year_growth,
    sum(billed) OVER (PARTITION BY department_id, year(month) ORDER BY month) AS year_to_date
FROM calendar LEFT JOIN billing USING (department_id, month)
WINDOW w AS (PARTITION BY department_id ORDER BY month)
