SELECT year(visit_start) AS visit_year, plan_id, count(*) AS n_invoices, coalesce(sum(total_amount), 0) AS billed,
    coalesce(sum(paid_amount) FILTER (upper(strip_accents(payer_type)) = 'INSURER'), 0) AS paid_by_insurer,
    coalesce(sum(paid_amount) FILTER (upper(strip_accents(payer_type)) = 'PATIENT'), 0) AS paid_by_patient,
    coalesce(sum(paid_amount), 0) - paid_by_insurer - paid_by_patient AS paid_by_other,
    billed / nullif(sum(billed) OVER (PARTITION BY visit_year), 0) AS billed_share
FROM invoice JOIN clinical_visit USING (visit_id) JOIN ${visit_coverage} USING (visit_id)
WHERE visit_start IS NOT NULL
GROUP BY visit_year, plan_id
