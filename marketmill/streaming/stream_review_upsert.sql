SELECT *, count(*) OVER (PARTITION BY review_id) AS times_seen
FROM $filled_reviews
WHERE review_score IS NULL OR review_score BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date, review_answer_timestamp, order_id,
                           review_score, review_comment_title, review_comment_message) = 1
