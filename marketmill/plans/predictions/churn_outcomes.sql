-- Each person's history at the cut-off, and whether they stayed away for the six months after it.
SELECT customer_unique_id, count(*) FILTER (day < '2024-07-01') AS prior_orders,
       (DATE '2024-07-01' - max(day) FILTER (day < '2024-07-01'))::INT AS recency_days,
       NOT bool_or(day BETWEEN '2024-07-01' AND '2024-12-31') AS churned
FROM (SELECT customer_id, order_purchase_timestamp::DATE AS day FROM $valid_orders)
JOIN shop_customers USING (customer_id)
GROUP BY customer_unique_id
HAVING prior_orders > 0
