SELECT visit_id, strftime(visit_start, '%Y-%m') AS visit_month, patient_id, department_id, b.*, d.*, p.*, i.*
FROM clinical_visit AS v,
    (SELECT max(systolic_bp) AS max_systolic_bp FROM visit_vitals WHERE visit_id = v.visit_id) AS b,
    (
        SELECT min(diagnosis_id) FILTER (upper(strip_accents(diagnosis_role)) = 'PRIMARY') AS primary_diagnosis_id,
            count(DISTINCT diagnosis_id) AS diagnosis_count
        FROM visit_diagnosis WHERE visit_id = v.visit_id
    ) AS d,
    (
        SELECT count(*) AS procedure_rows, sum(quantity::DECIMAL(20, 0) * unit_price) AS procedure_charges
        FROM visit_procedure WHERE visit_id = v.visit_id
    ) AS p,
    (
        SELECT count(*) AS invoice_count, sum(total_amount) AS billed, sum(paid_amount) AS paid
        FROM invoice WHERE visit_id = v.visit_id
    ) AS i
