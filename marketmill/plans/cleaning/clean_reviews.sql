SELECT * FROM $filled_reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_creation_date, review_answer_timestamp, order_id,
                           review_score, review_comment_title, review_comment_message) = 1
