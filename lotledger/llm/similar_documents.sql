WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along,
                                      lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a_id, b.doc_id AS b_id, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a_id, b_id
    FROM common JOIN sizes a ON a.doc_id = a_id JOIN sizes b ON b.doc_id = b_id
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b_id FROM reachable JOIN links ON a_id = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
