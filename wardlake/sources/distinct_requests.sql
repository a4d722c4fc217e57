-- Each request once, with the row that it names and whether its payload is a JSON object.
-- DuckDB also accepts trailing commas, NaN and Infinity, which JSON does not have.
SELECT DISTINCT *,
    CASE target_table
        WHEN 'department' THEN department_id
        WHEN 'provider' THEN provider_id
        WHEN 'patient' THEN patient_id
        WHEN 'clinical_visit' THEN visit_id
        WHEN 'diagnosis' THEN diagnosis_id
        WHEN 'procedure_master' THEN procedure_id
        WHEN 'invoice' THEN invoice_id
    END AS target_id,
    CASE
        WHEN regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[]}]|nan|inf', 'i') THEN true
        WHEN json_valid(payload) THEN json_type(payload) <> 'OBJECT'
        ELSE true
    END AS malformed
FROM change_request
