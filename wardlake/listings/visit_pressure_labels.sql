SELECT visit_id, coalesce(round(avg(systolic_bp))::BIGINT::VARCHAR, 'Not recorded') AS systolic_label
FROM clinical_visit LEFT JOIN visit_vitals USING (visit_id)
GROUP BY ALL
