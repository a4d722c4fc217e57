SELECT batch_id, target_table, target_id, child AS child_table, count(*) AS blocking_rows
FROM ${requested_deletes} JOIN ${stored_references} ON parent = target_table AND id = target_id
WHERE on_delete = 'restrict'
GROUP BY ALL
