WITH
texts AS (
    SELECT doc_id, regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM folded_documents
),
items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
),
wanted AS (
    SELECT item_id, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM items)
    WHERE len(words) > 0
),
onward AS (
    SELECT doc_id, place, list(word) OVER ten AS following
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM onward JOIN wanted ON following[1] = passage[1]
        WHERE following[1:len(passage)] = passage
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
