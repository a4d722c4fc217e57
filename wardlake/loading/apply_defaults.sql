SELECT request_id, target_table, column_name, NOT named AS was_omitted, filled AS final_value
FROM ${request_cells}
WHERE change_type = 'INSERT' AND default_value IS NOT NULL
