SELECT procedure_id,
    round((sum(unit_price) * 1000000)::HUGEINT / count(unit_price))::DECIMAL(18, 0) * 0.000001 AS mean_price
FROM visit_procedure
GROUP BY ALL
