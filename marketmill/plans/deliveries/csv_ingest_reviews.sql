SELECT record_id, texts[1] AS review_id, texts[2] AS order_id,
       CASE WHEN regexp_full_match(texts[3], '[+-]?[0-9]+') THEN try_cast(texts[3] AS INT) END AS review_score,
       texts[4] AS review_comment_title, texts[5] AS review_comment_message,
       times[6] AS review_creation_date, times[7] AS review_answer_timestamp
FROM $record_fields
WHERE ends_with(file_path, '/order_reviews.csv') AND record_no <> 0 AND len(fields) = 7 AND review_id IS NOT NULL
