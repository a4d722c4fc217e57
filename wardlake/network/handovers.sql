SELECT sender, receiver, count(*) AS handovers
FROM (
    SELECT provider_id AS receiver,
        lag(provider_id) OVER (PARTITION BY patient_id ORDER BY visit_start, visit_id) AS sender
    FROM ${completed_visits} SEMI JOIN provider USING (provider_id)
    WHERE patient_id IS NOT NULL
)
WHERE sender <> receiver
GROUP BY ALL
