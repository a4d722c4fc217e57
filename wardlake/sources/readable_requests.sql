-- Inserts and updates without a fault, with the columns that they name and a map of their literals.
SELECT *
FROM ${distinct_requests}
JOIN (
    SELECT request_id, coalesce(list(column_name) FILTER (named), []) AS named,
        map(list(column_name), list(filled)) AS sent
    FROM ${request_cells}
    GROUP BY request_id
    HAVING count(fault) = 0
) USING (request_id)
