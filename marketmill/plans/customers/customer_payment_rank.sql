SELECT customer_unique_id, sum(payment_value)::DECIMAL(20, 2) AS total_payment_amount,
       rank() OVER (ORDER BY sum(payment_value) DESC) AS payment_rank
FROM order_payments JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
GROUP BY customer_unique_id
