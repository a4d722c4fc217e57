WITH ids AS (
    SELECT * FROM ${stored_ids}
), changes AS (
    SELECT DISTINCT target_table, target_id AS old_id, new_id
    FROM ${distinct_requests} JOIN ids ON parent = target_table AND id = target_id
    WHERE change_type = 'REKEY'
), checked AS (
    SELECT *,
        CASE
            WHEN new_id IS NULL THEN 'NULL_ID'
            WHEN EXISTS (FROM ids WHERE parent = target_table AND id = new_id) THEN 'TAKEN'
            WHEN count(*) OVER (PARTITION BY target_table, old_id) > 1
                OR count(*) OVER (PARTITION BY target_table, new_id) > 1 THEN 'AMBIGUOUS'
            ELSE 'APPLIED'
        END AS outcome
    FROM changes
)
SELECT target_table, old_id, new_id, outcome, count(id) FILTER (outcome = 'APPLIED') AS references_changed
FROM checked LEFT JOIN ${stored_references} ON parent = target_table AND id = old_id
GROUP BY ALL
