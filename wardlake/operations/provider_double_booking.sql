WITH appointments AS (
    FROM clinical_visit
    WHERE scheduled_start < scheduled_end AND upper(strip_accents(visit_status)) IS DISTINCT FROM 'CANCELLED'
)
SELECT a.visit_id, a.provider_id, a.scheduled_start, a.scheduled_end, count(*) AS n_clashes,
    min(b.visit_id) AS first_clash_id
FROM appointments AS a
JOIN appointments AS b
    ON a.provider_id = b.provider_id AND a.visit_id <> b.visit_id
    AND a.scheduled_start < b.scheduled_end AND b.scheduled_start < a.scheduled_end
GROUP BY ALL
