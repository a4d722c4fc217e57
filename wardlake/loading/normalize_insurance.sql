WITH spellings AS (
    SELECT plan_id, payer_name, plan_name, plan_type, count(*) AS times FROM ${coverage_rows} GROUP BY ALL
), plans AS (
    SELECT plan_id, count(*) AS coverage_rows, count(DISTINCT patient_id) AS members FROM ${coverage_rows} GROUP BY ALL
)
SELECT plan_id, payer_name, plan_name, plan_type, coverage_rows, members, coverage_rows - times AS variant_rows
FROM spellings JOIN plans USING (plan_id)
QUALIFY row_number() OVER (
    PARTITION BY plan_id ORDER BY times DESC, payer_name NULLS LAST, plan_name NULLS LAST, plan_type NULLS LAST
) = 1
