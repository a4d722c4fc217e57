WITH RECURSIVE steps AS (
    SELECT target_table, target_id AS old_id, arg_max(new_id, request_id) AS new_id
    FROM ${distinct_requests}
    WHERE change_type = 'REKEY' AND target_id IS NOT NULL AND new_id IS NOT NULL
    GROUP BY ALL
), walks AS (
    SELECT target_table, old_id, new_id AS reached, [old_id] AS passed FROM steps
    UNION ALL
    SELECT w.target_table, w.old_id, s.new_id, list_append(passed, reached)
    FROM walks AS w JOIN steps AS s ON s.target_table = w.target_table AND s.old_id = w.reached
    WHERE NOT list_contains(passed, reached)
), ended AS (
    SELECT w.* FROM walks AS w ANTI JOIN steps AS s ON s.target_table = w.target_table AND s.old_id = w.reached
)
SELECT target_table, old_id, reached AS final_id, len(passed) AS n_steps, reached IS NULL AS loops
FROM steps LEFT JOIN ended USING (target_table, old_id)
