SELECT visit_id, v.provider_id, v.department_id, visit_start::DATE AS visit_day,
    if(count(p.department_id) > 0, 'OTHER_DEPARTMENT', 'NO_POSTING') AS reason
FROM clinical_visit AS v
SEMI JOIN provider USING (provider_id)
LEFT JOIN ${posting_rows} AS p
    ON p.provider_id = v.provider_id AND start_date <= visit_start::DATE
    AND (end_date IS NULL OR visit_start::DATE <= end_date)
WHERE v.department_id IS NOT NULL AND visit_start IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (p.department_id = v.department_id) = 0
