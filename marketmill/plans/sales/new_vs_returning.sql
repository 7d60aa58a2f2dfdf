WITH buyers AS (
    SELECT 'customer_id' AS customer_key, count(*) AS placed FROM $valid_orders GROUP BY customer_id
    UNION ALL
    SELECT 'customer_unique_id', count(*) FROM $valid_orders JOIN shop_customers USING (customer_id)
    GROUP BY customer_unique_id
)
SELECT customer_key, if(placed = 1, 'New Customer', 'Returning Customer') AS customer_type, count(*) AS customer_count,
       (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY customer_key)) / 100)::DECIMAL(5, 2) AS percentage
FROM buyers GROUP BY customer_key, customer_type
