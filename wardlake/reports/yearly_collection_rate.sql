SELECT name AS department_name, year(visit_start) AS billing_year, sum(total_amount) AS billed,
    sum(paid_amount) AS paid, paid::DOUBLE / nullif(billed, 0) AS collection_rate
FROM invoice JOIN clinical_visit USING (visit_id) JOIN department USING (department_id)
GROUP BY department_name, billing_year
