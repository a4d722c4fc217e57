SELECT 'department' AS table_name, 'ck_dept_code' AS rule_name, *
FROM (
    SELECT 'STORED' AS origin, department_id AS row_id, dept_code AS code FROM department
    UNION ALL SELECT 'REQUESTED', request_id, literal FROM ${request_cells} WHERE column_name = 'dept_code'
)
WHERE NOT starts_with(upper(strip_accents(code)), 'BHC-')
