WITH deleted AS (
    SELECT DISTINCT target_id
    FROM ${requested_deletes}
    WHERE target_table = 'procedure_master'
        AND batch_id NOT IN (SELECT batch_id FROM ${delete_restrict} WHERE target_table = 'procedure_master')
)
SELECT invoice_line.* REPLACE (nullif(procedure_id, target_id) AS procedure_id), target_id IS NOT NULL AS cleared
FROM invoice_line LEFT JOIN deleted ON target_id = procedure_id
