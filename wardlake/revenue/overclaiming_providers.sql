WITH claimed AS (
    SELECT visit_id, procedure_id, sum(quantity) AS quantity, max(unit_price) AS price
    FROM (SELECT DISTINCT visit_id, procedure_id, quantity, unit_price FROM claim_line)
    WHERE procedure_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY ALL
), performed AS (
    SELECT visit_id, procedure_id, sum(quantity) AS quantity, max(unit_price) AS price
    FROM (SELECT DISTINCT visit_id, procedure_id, quantity, unit_price FROM visit_procedure)
    WHERE procedure_id IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY ALL
), visits AS (
    SELECT visit_id,
        [max(c.price) FILTER (p.price IS NULL) > min(p.price) FILTER (c.price IS NULL),
         count(c.price) > count(p.price), bool_or(c.quantity > p.quantity), bool_or(c.price > p.price)] AS found
    FROM claimed c FULL JOIN performed p USING (visit_id, procedure_id)
    GROUP BY ALL HAVING count(c.price) > 0
), providers AS (
    SELECT provider_id, count(*) AS claimed_visits, [count(*) FILTER (found[1]), count(*) FILTER (found[2]),
        count(*) FILTER (found[3]), count(*) FILTER (found[4])] AS seen
    FROM visits JOIN clinical_visit USING (visit_id) WHERE provider_id IS NOT NULL GROUP BY ALL
), kinds AS (
    SELECT *, seen[kind] AS n, claimed_visits * (sum(seen[kind]) OVER w / sum(claimed_visits) OVER w) AS expected
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS kind FROM providers) WINDOW w AS (PARTITION BY kind)
)
SELECT provider_id, claimed_visits, seen[1] AS upcoded_visits, seen[2] AS extra_item_visits,
    seen[3] AS higher_quantity_visits, seen[4] AS higher_price_visits,
    CASE WHEN n > expected THEN sqrt(greatest(2 * (n * ln(n / expected) - (n - expected)), 0)) ELSE 0 END AS score,
    CASE WHEN score >= 4 THEN ['upcoded', 'extra_item', 'higher_quantity', 'higher_price'][kind] END AS habit
FROM kinds QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY score DESC, kind) = 1
