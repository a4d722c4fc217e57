SELECT table_name, rule_name, sum(n_rows)::BIGINT AS broken_rows, row_count AS table_rows,
    broken_rows / row_count AS broken_share
FROM (
    SELECT *, column_name || ' is null' AS rule_name FROM ${audit_not_null}
    UNION ALL BY NAME SELECT *, column_name || ' is too long' AS rule_name FROM ${audit_text_length}
    UNION ALL BY NAME FROM ${audit_allowed_values}
    UNION ALL BY NAME FROM ${audit_range}
    UNION ALL BY NAME FROM ${audit_period}
    UNION ALL BY NAME FROM ${audit_cross_column}
)
JOIN ${publish_tables} USING (table_name)
GROUP BY table_name, rule_name, row_count
