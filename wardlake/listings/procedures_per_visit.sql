SELECT visit_id, count(procedure_id) AS procedure_events
FROM clinical_visit LEFT JOIN visit_procedure USING (visit_id)
GROUP BY ALL
