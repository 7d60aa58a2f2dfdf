-- The distinct reviews of each order that have a valid score.
SELECT DISTINCT order_id, review_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5
