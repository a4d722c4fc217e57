SELECT department_id, year(visit_start) AS visit_year, list(total_amount ORDER BY total_amount) AS amounts
FROM invoice JOIN clinical_visit USING (visit_id) JOIN department USING (department_id)
WHERE total_amount IS NOT NULL AND visit_start IS NOT NULL
GROUP BY ALL
