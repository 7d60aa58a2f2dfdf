WITH RECURSIVE docs AS MATERIALIZED $document_words,
places AS (SELECT doc_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
word_pairs AS (SELECT *, lead(word) OVER (PARTITION BY doc_no ORDER BY place) AS next_word FROM places),
shingles AS (
    SELECT DISTINCT doc_no,
           translate(concat_ws(' ', word, next_word), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM word_pairs WHERE next_word IS NOT NULL OR place = 0),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_no AS own, other.doc_no AS linked
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_no, other.doc_no, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reach (doc_no, reached_id) AS (
    SELECT doc_no, doc_id FROM docs
    UNION
    SELECT linked, reached_id FROM reach JOIN links ON doc_no = own),
components AS (SELECT doc_no, min(reached_id) AS component_id FROM reach GROUP BY doc_no)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN components USING (doc_no) LEFT JOIN (SELECT DISTINCT doc_no, size FROM sized) USING (doc_no)
