WITH sold AS (
    FROM $sold_items
), trade AS (
    SELECT seller_id, count(DISTINCT order_id) AS order_count, count(order_id) AS item_count,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
           count(DISTINCT order_id) FILTER (
               order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
           ) AS late_orders
    FROM sellers LEFT JOIN sold USING (seller_id) GROUP BY seller_id
)
SELECT trade.*, count(review_score) AS review_count, avg(review_score) AS avg_review_score
FROM trade
LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM sold) USING (seller_id)
LEFT JOIN $scored_reviews USING (order_id)
GROUP BY ALL
