-- Every document with its words, numbered so that rows with the same id stay apart.
SELECT row_number() OVER (ORDER BY doc_id, text) AS doc_no, doc_id, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
