WITH pieces AS (
    SELECT department_id, day::DATE AS calendar_day, greatest(visit_start, day) AS since,
        least(visit_end, day + INTERVAL 1 DAY) AS until
    FROM (
        SELECT *, unnest(generate_series(visit_start::DATE, visit_end::DATE, INTERVAL 1 DAY)) AS day FROM clinical_visit
    )
    WHERE since < until
), instants AS (
    SELECT department_id, calendar_day, instant, count(*) FILTER (since <= instant AND instant < until) AS under_way,
        sum(date_diff('second', since, until))::BIGINT AS visit_seconds
    FROM (SELECT DISTINCT department_id, calendar_day, since AS instant FROM pieces)
    JOIN pieces USING (department_id, calendar_day)
    GROUP BY ALL
)
SELECT department_id, calendar_day, under_way AS peak_visits, instant AS peak_at, visit_seconds
FROM instants
QUALIFY row_number() OVER (PARTITION BY department_id, calendar_day ORDER BY under_way DESC, instant) = 1
