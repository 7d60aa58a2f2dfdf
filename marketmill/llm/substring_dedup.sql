WITH docs AS MATERIALIZED $document_words,
places AS (SELECT doc_no, doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM places WINDOW ahead AS (PARTITION BY doc_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT *, (passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage)) IS TRUE AS seen FROM windows),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged),
kept AS (
    SELECT doc_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM covered WHERE NOT removed GROUP BY doc_no)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_no)
