WITH runs AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY patient_id ORDER BY day))::INT AS run FROM ${covered_days}
)
SELECT patient_id, min(day) AS spell_start, max(day) AS spell_end, count(DISTINCT plan_id) AS n_plans,
    spell_start - lag(spell_end) OVER (PARTITION BY patient_id ORDER BY spell_start) - 1 AS gap_days
FROM runs
GROUP BY patient_id, run
