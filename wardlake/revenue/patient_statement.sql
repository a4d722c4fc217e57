WITH invoices AS (
    FROM invoice JOIN clinical_visit USING (visit_id) SEMI JOIN patient USING (patient_id)
    WHERE issued_at IS NOT NULL AND total_amount IS NOT NULL AND paid_amount IS NOT NULL
), entries AS (
    SELECT invoice_id, 'CHARGE' AS entry_type, patient_id, issued_at AS entry_at, total_amount AS amount FROM invoices
    UNION ALL
    SELECT invoice_id, 'PAYMENT', patient_id, coalesce(paid_at, issued_at), -paid_amount FROM invoices
    WHERE paid_amount <> 0
)
SELECT invoice_id, entry_type, patient_id, row_number() OVER w AS entry_no, entry_at, amount,
    sum(amount) OVER w AS running_balance
FROM entries
WINDOW w AS (PARTITION BY patient_id ORDER BY entry_at, entry_type, invoice_id)
