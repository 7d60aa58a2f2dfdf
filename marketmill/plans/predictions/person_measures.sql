-- The recency, frequency and monetary value on which persons are clustered.
SELECT customer_unique_id, (DATE '2025-01-01' - max(purchase_date))::INT AS recency_days, count(*) AS frequency,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS monetary
FROM $sold_items JOIN shop_customers USING (customer_id)
WHERE purchase_date IS NOT NULL
GROUP BY customer_unique_id
