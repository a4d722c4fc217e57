WITH visits AS (
    SELECT *, if(visit_end >= visit_start, visit_end, visit_start) AS left_at
    FROM ${completed_visits}
    WHERE patient_id IS NOT NULL
)
SELECT v.visit_id, v.patient_id, v.left_at, count(e.visit_id) AS n_returns,
    first(e.visit_id ORDER BY e.visit_start, e.visit_id) AS return_visit_id,
    date_diff('second', v.left_at, min(e.visit_start)) AS seconds_to_return
FROM visits AS v
LEFT JOIN (FROM visits WHERE upper(strip_accents(visit_type)) = 'EMERGENCY') AS e
    ON e.patient_id = v.patient_id AND e.visit_start > v.left_at AND e.visit_start <= v.left_at + INTERVAL 720 HOURS
GROUP BY v.visit_id, v.patient_id, v.left_at
