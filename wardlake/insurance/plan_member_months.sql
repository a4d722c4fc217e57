SELECT plan_id, strftime(month_end, '%Y-%m') AS coverage_month, count(*) AS members, sum(days)::BIGINT AS member_days,
    count(*) FILTER (days = day(month_end)) AS full_month_members
FROM (
    SELECT plan_id, patient_id, last_day(day) AS month_end, count(*) AS days
    FROM ${covered_days}
    WHERE day >= DATE '2023-01-01'
    GROUP BY ALL
)
GROUP BY ALL
