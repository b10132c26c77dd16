-- Every document is scored for every item.
WITH counts AS (
    SELECT place, doc_id, term, count(*) AS tf
    FROM (SELECT place, doc_id,
                 unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT row_number() OVER () AS place, doc_id, text FROM documents))
    GROUP BY ALL
), asked AS (
    SELECT DISTINCT item_id, term
    FROM (SELECT item_id,
                 unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
          FROM benchmark)
), corpus AS (
    SELECT count(DISTINCT place) AS n_docs, sum(tf) AS n_uses FROM counts
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM counts, corpus GROUP BY term, n_docs
), lengths AS (
    SELECT place, 50 + 50 * sum(tf) * n_docs // n_uses AS damping FROM counts, corpus GROUP BY place, n_docs, n_uses
), scores AS (
    SELECT item_id, doc_id, CAST(sum(weight * (1000000000 * tf // (1000 * tf + 20 * damping))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (place)
    GROUP BY item_id, place, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS FIRST) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
