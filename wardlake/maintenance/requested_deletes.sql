-- The stored rows that each batch asks to delete.
SELECT DISTINCT batch_id, target_table, target_id
FROM ${distinct_requests} JOIN ${stored_ids} ON parent = target_table AND id = target_id
WHERE change_type = 'DELETE'
