SELECT invoice_id, visit_id, visit_start, total_amount FROM invoice JOIN clinical_visit USING (visit_id)
