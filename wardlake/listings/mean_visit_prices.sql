SELECT visit_id, round(cents / n)::DECIMAL(18, 0) * 0.01 AS mean_price,
    round(cents / (100 * n))::DECIMAL(18, 0) AS whole_price
FROM (
    SELECT visit_id, (sum(unit_price) * 100)::BIGINT AS cents, count(unit_price) AS n FROM visit_procedure GROUP BY ALL
)
