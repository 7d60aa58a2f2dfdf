SELECT customer_state, standardized_city_name AS city, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS customer_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       rank() OVER (PARTITION BY customer_state ORDER BY revenue DESC)::INT AS state_rank
FROM $sold_items JOIN $standardize_customers USING (customer_id)
GROUP BY customer_state, standardized_city_name
