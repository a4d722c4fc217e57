SELECT patient_id, billed, row_number() OVER w AS billing_rank,
    ceil(10 * billing_rank / count(*) OVER ())::INT AS decile,
    sum(billed) OVER w / sum(billed) OVER () AS cumulative_share
FROM ${patient_billed_totals}
WHERE billed > 0
WINDOW w AS (ORDER BY billed DESC, patient_id)
