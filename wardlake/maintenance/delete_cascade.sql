WITH handled (target_table) AS (
    VALUES ('patient'), ('clinical_visit'), ('invoice')
), deleted AS (
    SELECT DISTINCT target_table, target_id
    FROM ${requested_deletes} JOIN handled USING (target_table)
    WHERE batch_id NOT IN (SELECT batch_id FROM ${delete_restrict} JOIN handled USING (target_table))
)
SELECT target_table, target_id, child AS table_name, count(*) AS rows_removed
FROM deleted JOIN ${stored_references} ON parent = target_table AND id = target_id
GROUP BY ALL
UNION ALL
SELECT target_table, target_id, target_table, 1 FROM deleted
