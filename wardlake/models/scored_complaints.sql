SELECT visit_id, min(diagnosis_id) FILTER (upper(strip_accents(diagnosis_role)) = 'PRIMARY') AS actual_diagnosis_id
FROM clinical_visit LEFT JOIN (FROM visit_diagnosis JOIN diagnosis USING (diagnosis_id)) USING (visit_id)
WHERE visit_start >= '2025-07-01' AND trim(chief_complaint, ' ') <> ''
GROUP BY ALL
