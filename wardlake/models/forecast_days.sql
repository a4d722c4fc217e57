SELECT d.department_id, forecast_day, count(visit_id) AS actual_visits
FROM (SELECT department_id, DATE '2026-03-01' + unnest(range(28))::INT AS forecast_day FROM department) AS d
LEFT JOIN clinical_visit AS v ON v.department_id = d.department_id AND visit_start::DATE = forecast_day
GROUP BY ALL
