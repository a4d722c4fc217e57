WITH visits AS (
    SELECT patient_id, visit_id,
        (SELECT count(procedure_id) FROM visit_procedure AS p WHERE p.visit_id = v.visit_id) AS events
    FROM clinical_visit AS v
), pressures AS (
    SELECT patient_id, round(sum(systolic_bp * greatest(events, 1)) / sum(greatest(events, 1)))::BIGINT AS mean
    FROM visits JOIN visit_vitals USING (visit_id)
    WHERE systolic_bp IS NOT NULL
    GROUP BY ALL
)
SELECT patient_id, mrn, patient_name, coalesce(n, 0) AS visit_count, coalesce(events, 0)::BIGINT AS procedure_events,
    coalesce(mean::VARCHAR, 'Not recorded') AS avg_sys_bp,
    if(n >= 3 OR events >= 3, 'HIGH', if(n = 2, 'MEDIUM', 'LOW')) || '_UTILIZATION' AS utilization_segment
FROM ${patient_labels}
LEFT JOIN (SELECT patient_id, count(*) AS n, sum(events) AS events FROM visits GROUP BY ALL) USING (patient_id)
LEFT JOIN pressures USING (patient_id)
