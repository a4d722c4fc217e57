SELECT visit_id, department_id, visit_start, min(issued_at) AS first_issued_at,
    if(first_issued_at IS NULL, 'UNBILLED', 'LATE') AS finding
FROM ${completed_visits} LEFT JOIN invoice USING (visit_id)
GROUP BY visit_id, department_id, visit_start
HAVING first_issued_at IS NULL OR first_issued_at > visit_start + INTERVAL 168 HOURS
