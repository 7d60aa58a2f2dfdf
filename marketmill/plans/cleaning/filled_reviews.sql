-- The reviews with their missing comments filled.
SELECT * REPLACE (coalesce(review_comment_title, 'no comment') AS review_comment_title,
                  coalesce(review_comment_message, 'no comment') AS review_comment_message)
FROM order_reviews
