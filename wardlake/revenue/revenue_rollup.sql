SELECT grouping(visit_year) + grouping(department_id) + grouping(category) AS rollup_level,
    visit_year, department_id, category, count(*) AS procedure_rows, count(DISTINCT patient_id) AS n_patients,
    sum(quantity::DECIMAL(20, 0) * unit_price) AS charges
FROM visit_procedure
JOIN (SELECT *, year(visit_start) AS visit_year FROM clinical_visit) USING (visit_id)
JOIN (SELECT procedure_id, upper(category) AS category FROM procedure_master) USING (procedure_id)
GROUP BY ROLLUP (visit_year, department_id, category)
HAVING procedure_rows > 0
