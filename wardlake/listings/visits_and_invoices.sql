SELECT visit_id, invoice_id, total_amount FROM clinical_visit LEFT JOIN invoice USING (visit_id)
