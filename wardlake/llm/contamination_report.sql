WITH texts AS (
  SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
  UNION ALL SELECT NULL, item_id, true, text FROM benchmark),
split AS (
  SELECT *, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts),
wanted AS (
  SELECT item_id, size, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM (SELECT *, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0)),
windows AS (
  SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
         unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM wanted)) AS size FROM split WHERE NOT is_item)),
hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM windows JOIN wanted USING (size, phrase))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
