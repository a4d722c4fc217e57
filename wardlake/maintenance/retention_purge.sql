WITH purged AS (
    SELECT visit_id FROM clinical_visit WHERE visit_start < DATE '2024-01-01'
    EXCEPT
    SELECT visit_id FROM invoice
    WHERE (upper(strip_accents(invoice_status)) = 'VOID' OR paid_amount >= total_amount) IS NOT TRUE
), everything AS (
    SELECT 'clinical_visit' AS table_name, visit_id FROM clinical_visit
    UNION ALL SELECT 'visit_vitals', visit_id FROM visit_vitals
    UNION ALL SELECT 'visit_diagnosis', visit_id FROM visit_diagnosis
    UNION ALL SELECT 'visit_procedure', visit_id FROM visit_procedure
    UNION ALL SELECT 'invoice', visit_id FROM invoice
    UNION ALL SELECT 'invoice_line', visit_id FROM invoice_line LEFT JOIN invoice USING (invoice_id)
), names (name) AS (
    VALUES ('clinical_visit'), ('visit_vitals'), ('visit_diagnosis'), ('visit_procedure'), ('invoice'), ('invoice_line')
)
SELECT name AS table_name, count(everything.table_name) AS rows_before, count(purged.visit_id) AS rows_archived,
    rows_before - rows_archived AS rows_kept
FROM names LEFT JOIN everything ON everything.table_name = name LEFT JOIN purged USING (visit_id)
GROUP BY name
