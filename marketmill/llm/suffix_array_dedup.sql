WITH docs AS MATERIALIZED (SELECT doc_no, doc_id, encode(text) AS bytes, strlen(text) AS n_bytes FROM $document_words),
-- Overlapping parts spare each byte's row a copy of the whole text.
parts AS MATERIALIZED (
    SELECT doc_no, base, bytes[base + 1:base + 1199] AS part
    FROM (SELECT doc_no, bytes, unnest(range(0, n_bytes, 1000)) AS base FROM docs)),
windows AS MATERIALIZED (
    SELECT doc_no, base + step AS place, hex(part[step:step]) AS byte,
           CASE WHEN step + 199 <= octet_length(part) THEN md5_number(part[step:step + 199]) END AS passage
    FROM (SELECT *, unnest(generate_series(1, least(octet_length(part), 1000))) AS step FROM parts)),
judged AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_no ORDER BY place ROWS 199 PRECEDING) AS removed FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_no ORDER BY place) AS opens FROM covered),
totals AS (
    SELECT doc_no, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
           string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept_hex
    FROM runs GROUP BY doc_no)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept_hex, ''))) AS kept_sha256
FROM docs LEFT JOIN totals USING (doc_no)
