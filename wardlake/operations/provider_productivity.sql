WITH visits AS (
    SELECT *, upper(strip_accents(role)) AS role_code,
        (SELECT count(*) FROM visit_procedure WHERE visit_id = v.visit_id) AS procedures,
        (SELECT sum(total_amount) FROM invoice WHERE visit_id = v.visit_id) AS amount
    FROM ${completed_visits} AS v JOIN provider USING (provider_id)
)
SELECT provider_id, strftime(visit_start, '%Y-%m') AS visit_month, count(*) AS n_visits,
    count(DISTINCT patient_id) AS n_patients,
    coalesce(sum(date_diff('second', visit_start, visit_end)) FILTER (visit_end >= visit_start), 0)::BIGINT
        AS visit_seconds,
    sum(procedures)::BIGINT AS procedure_rows, coalesce(sum(amount), 0) AS billed,
    rank() OVER (PARTITION BY visit_month, role_code ORDER BY billed DESC) AS rank_in_role
FROM visits
GROUP BY provider_id, visit_month, role_code
