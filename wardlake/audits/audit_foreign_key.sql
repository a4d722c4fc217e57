SELECT child AS table_name, column_name, id AS missing_id, count(*) AS n_rows
FROM ${stored_references} ANTI JOIN ${stored_ids} USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
