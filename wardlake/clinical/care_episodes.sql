WITH gaps AS (
    SELECT *, (SELECT sum(total_amount) FROM invoice WHERE visit_id = v.visit_id) AS amount,
        visit_start::DATE - lag(visit_start::DATE) OVER (PARTITION BY patient_id ORDER BY visit_start) AS gap
    FROM ${completed_visits} AS v
    WHERE patient_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (gap IS NULL OR gap > 30) OVER (PARTITION BY patient_id ORDER BY visit_start) AS episode_no
    FROM gaps
)
SELECT patient_id, episode_no, min(visit_start) AS first_start, max(visit_start) AS last_start, count(*) AS n_visits,
    count(DISTINCT department_id) AS n_departments, coalesce(sum(amount), 0) AS billed
FROM numbered
GROUP BY ALL
