WITH billing AS (
    SELECT visit_id, count(*) AS invoices, sum(total_amount) AS billed, sum(paid_amount) AS paid FROM invoice GROUP BY ALL
)
SELECT payer_name, plan_type, count(DISTINCT plan_id) AS n_plans, count(DISTINCT patient_id) AS n_patients,
    count(*) AS n_visits, coalesce(sum(invoices), 0)::BIGINT AS n_invoices,
    coalesce(sum(billed), 0)::DECIMAL(20,2) AS billed, coalesce(sum(paid), 0)::DECIMAL(20,2) AS paid
FROM clinical_visit JOIN ${visit_coverage} USING (visit_id) LEFT JOIN billing USING (visit_id)
    LEFT JOIN ${normalize_insurance} USING (plan_id)
GROUP BY payer_name, plan_type
