SELECT visit_id, date_diff('second', visit_start, visit_end) / 60 AS actual_minutes,
    visit_start < '2025-07-01' AS training
FROM ${completed_visits}
WHERE actual_minutes > 0 AND actual_minutes <= 480
