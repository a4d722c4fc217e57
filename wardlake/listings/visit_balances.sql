SELECT visit_id, coalesce(sum(total_amount - paid_amount), 0) AS outstanding
FROM clinical_visit LEFT JOIN invoice USING (visit_id)
GROUP BY ALL
