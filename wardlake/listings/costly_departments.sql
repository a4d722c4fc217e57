SELECT department_id,
    round((sum(total_amount) * 1000000)::HUGEINT / count(total_amount))::DECIMAL(18, 0) * 0.000001 AS mean_invoice
FROM invoice JOIN clinical_visit USING (visit_id)
GROUP BY ALL
HAVING mean_invoice > (SELECT avg(total_amount)::DECIMAL(18, 6) FROM invoice)
