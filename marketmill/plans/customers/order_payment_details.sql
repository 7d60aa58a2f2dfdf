SELECT customer_unique_id, order_id, payment_type, sum(payment_value)::DECIMAL(20, 2) AS order_payment_amount,
       avg(sum(payment_value)) OVER (PARTITION BY customer_unique_id)::DOUBLE AS avg_order_amount
FROM order_payments JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY customer_unique_id, order_id, payment_type
