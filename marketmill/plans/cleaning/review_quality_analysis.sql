SELECT review_id, order_id, review_score, order_status,
       (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 86400e6 AS response_days,
       (epoch_us(review_creation_date) - epoch_us(order_delivered_customer_date)) / 86400e6 AS days_after_delivery,
       coalesce(review_creation_date + INTERVAL 1 HOUR < order_purchase_timestamp, false)
           AS anomaly_review_before_purchase,
       coalesce(order_status = 'canceled' AND review_score <= 2, false) AS anomaly_negative_review_after_cancellation,
       review_comment_title IS NULL AND review_comment_message IS NULL AS is_silent_review,
       review_answer_timestamp IS NULL AS no_seller_response,
       coalesce(response_days > 30, false) AS slow_seller_response,
       coalesce(order_status IN ('created', 'approved', 'canceled'), false) AS review_before_shipping
FROM order_reviews LEFT JOIN shop_orders USING (order_id)
