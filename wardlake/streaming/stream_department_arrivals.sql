SELECT department_id, date_trunc('hour', visit_start) - to_hours(hours_back) AS window_start,
    window_start + INTERVAL 4 HOURS AS window_end, count(*) AS n_arrivals,
    count(*) FILTER (upper(strip_accents(visit_type)) = 'EMERGENCY') AS n_emergencies
FROM (SELECT *, unnest([0, 1, 2, 3]) AS hours_back FROM clinical_visit)
WHERE upper(strip_accents(visit_status)) IN ('IN_PROGRESS', 'COMPLETED')
    AND visit_start IS NOT NULL AND department_id IS NOT NULL
GROUP BY department_id, window_start
