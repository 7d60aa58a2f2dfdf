SELECT customer_unique_id, order_id, order_purchase_timestamp,
       lag(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
           AS previous_order_timestamp,
       ((epoch_us(order_purchase_timestamp) - epoch_us(previous_order_timestamp)) // 86400000000)::INT
           AS days_between_orders
FROM shop_orders JOIN shop_customers USING (customer_id)
