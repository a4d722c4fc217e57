WITH months AS (
    SELECT department_id, strftime(scheduled_start, '%Y-%m') AS scheduled_month, count(*) AS n_appointments,
        count(*) FILTER (status = 'COMPLETED') AS n_completed, count(*) FILTER (status = 'NO_SHOW') AS n_no_show,
        count(*) FILTER (status = 'CANCELLED') AS n_cancelled,
        list_sort(list(date_diff('second', scheduled_start, visit_start))
            FILTER (status = 'COMPLETED' AND visit_start IS NOT NULL)) AS waits
    FROM (SELECT *, upper(strip_accents(visit_status)) AS status FROM clinical_visit)
    JOIN department USING (department_id)
    WHERE scheduled_start IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), n_no_show / nullif(n_no_show + n_completed, 0) AS no_show_rate,
    waits[ceil(len(waits) / 2)::INT] AS median_wait_seconds, waits[ceil(9 * len(waits) / 10)::INT] AS p90_wait_seconds
FROM months
