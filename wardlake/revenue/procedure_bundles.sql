-- Sets grow by one procedure at a time, and only while they stay frequent.
WITH RECURSIVE items AS (
    SELECT DISTINCT visit_id, procedure_id FROM visit_procedure SEMI JOIN procedure_master USING (procedure_id)
), baskets AS (
    SELECT count(DISTINCT visit_id) AS n FROM items
), sets AS (
    SELECT visit_id, [procedure_id] AS ids FROM items
    UNION ALL
    SELECT visit_id, list_append(ids, procedure_id) AS grown
    FROM sets JOIN items USING (visit_id)
    WHERE procedure_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(10, n * 0.002) FROM baskets)
)
SELECT ids AS procedure_ids, len(ids) AS bundle_size, count(*) AS n_visits, count(*) / (FROM baskets) AS support
FROM sets
WHERE len(ids) > 1
GROUP BY ids
