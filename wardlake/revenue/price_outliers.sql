SELECT visit_id, procedure_id, performed_at, unit_price, median_price,
    if(unit_price > median_price, 'HIGH', 'LOW') AS direction
FROM visit_procedure
JOIN (
    SELECT procedure_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM visit_procedure
    WHERE unit_price IS NOT NULL
    GROUP BY procedure_id
    HAVING count(*) >= 5
) USING (procedure_id)
WHERE median_price > 0 AND (unit_price > 2 * median_price OR 2 * unit_price < median_price)
