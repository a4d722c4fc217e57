-- Means are held in whole millionths, since DuckDB averages decimals in floating point.
WITH sums AS (
    SELECT proc_code, name, base_price, grouping(proc_code) = 1 AS overall,
        (sum(unit_price) * 1000000)::HUGEINT AS total, count(*) AS n
    FROM visit_procedure LEFT JOIN procedure_master USING (procedure_id)
    WHERE unit_price IS NOT NULL
    GROUP BY GROUPING SETS ((proc_code, name, base_price), ())
), means AS (
    SELECT *, (sign(total) * ((2 * abs(total) + n) // (2 * n)))::DECIMAL(18, 0) * 0.000001 AS mean FROM sums
)
SELECT proc_code, name AS procedure_name, round(mean, 2) AS avg_charged_price, base_price,
    ['BELOW_BASE', 'AT_BASE', 'ABOVE_BASE'][sign(mean - base_price) + 2] AS pricing_position
FROM means
WHERE proc_code IS NOT NULL AND mean > (SELECT mean FROM means WHERE overall)
