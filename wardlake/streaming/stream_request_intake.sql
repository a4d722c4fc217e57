SELECT submitted_at::DATE AS submitted_day, target_table, change_type, sum(deliveries)::BIGINT AS n_deliveries,
    count(*) FILTER (NOT (malformed AND change_type IN ('INSERT', 'UPDATE'))) AS n_landed,
    count(*) - n_landed AS n_quarantined
FROM ${distinct_requests}
JOIN (SELECT request_id, count(*) AS deliveries FROM change_request GROUP BY ALL) USING (request_id)
GROUP BY submitted_day, target_table, change_type
