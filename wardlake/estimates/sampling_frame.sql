-- Every invoice that can be drawn, with its relative position in its stratum by id and by amount.
SELECT invoice_id, department_id, year(issued_at) AS issue_year, count(*) OVER w AS stratum_size, total_amount,
    (row_number() OVER (w ORDER BY invoice_id) - 0.5) / stratum_size AS by_id,
    (row_number() OVER (w ORDER BY total_amount NULLS FIRST, invoice_id) - 0.5) / stratum_size AS by_amount
FROM invoice JOIN clinical_visit USING (visit_id) JOIN department USING (department_id)
WHERE issued_at IS NOT NULL
WINDOW w AS (PARTITION BY department_id, year(issued_at))
