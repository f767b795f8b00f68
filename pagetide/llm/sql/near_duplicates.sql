WITH RECURSIVE
words AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS list FROM folded_documents)
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other, common = a.size AND common = b.size AS equal
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reach(one, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       coalesce((SELECT min(other) FROM reach WHERE one = doc_id), doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND equal), doc_id) AS leader_id,
       (SELECT count(*) FROM links WHERE one = doc_id AND other <> doc_id) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id)
