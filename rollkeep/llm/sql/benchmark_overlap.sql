WITH texts AS (
    SELECT source, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS source, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), tokens AS (
    SELECT source, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT source, id, n_words, place,
           list(word) OVER (PARTITION BY source, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM tokens
), item_windows AS (
    SELECT id AS item_id, run FROM runs WHERE source = 'item' AND len(run) = least(n_words, 13)
), document_windows AS (
    SELECT id, place, run[1:size] AS run
    FROM runs JOIN (SELECT DISTINCT len(run) AS size FROM item_windows) ON size <= len(run)
    WHERE source = 'document'
), covered AS (
    SELECT id, item_id, unnest(range(place, place + len(run))) AS place FROM document_windows JOIN item_windows USING (run)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM covered GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE source = 'document'
