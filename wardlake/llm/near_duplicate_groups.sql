WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS size FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
  SELECT shared.doc_id, other FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)),
reached AS (
  SELECT doc_id, doc_id AS origin FROM documents
  UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
