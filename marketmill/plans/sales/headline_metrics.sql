WITH carts AS (SELECT sum(price) AS cart FROM $sold_items GROUP BY order_id)
SELECT (SELECT coalesce(sum(cart), 0)::DECIMAL(20, 2) FROM carts) AS total_revenue,
       count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       (SELECT avg(cart)::DOUBLE FROM carts) AS avg_cart_value,
       (SELECT avg(if(order_status = 'delivered', 100, 0)) FROM shop_orders) AS conversion_rate_percent
FROM $valid_orders
