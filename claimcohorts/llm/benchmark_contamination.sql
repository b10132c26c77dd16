-- Per document, the words inside an occurrence of a benchmark window, and the items that these come from.
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT side, row_no, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), following AS MATERIALIZED (
    SELECT side, row_no, id, n, i,
           list(word) OVER (PARTITION BY side, row_no ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT side, row_no, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded)
), windows AS (
    SELECT id AS item_id, ahead AS phrase FROM following WHERE side = 'item' AND len(ahead) = least(n, 10)
), hits AS (
    SELECT row_no, item_id, unnest(range(i, i + len(phrase))) AS word_no
    FROM (
        SELECT row_no, i, ahead[:width] AS phrase
        FROM following, (SELECT DISTINCT len(phrase) AS width FROM windows)
        WHERE side = 'document'
    ) JOIN windows USING (phrase)
), per_document AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN per_document USING (row_no)
WHERE side = 'document'
