WITH sequenced AS (
    FROM $customer_order_intervals
), persons AS (
    SELECT customer_unique_id, count(*) AS placed, avg(days_between_orders) AS own_mean FROM sequenced GROUP BY ALL
)
SELECT count(*) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
       (SELECT count(own_mean) FROM persons) AS repeat_customers, avg(days_between_orders) AS mean_gap_days,
       (SELECT avg(own_mean) FROM persons) AS mean_customer_gap_days,
       100 * count(days_between_orders) / nullif(count(*), 0) AS repeat_order_pct,
       (SELECT customer_unique_id FROM persons ORDER BY placed DESC, customer_unique_id LIMIT 1) AS top_customer,
       (SELECT max(placed) FROM persons) AS top_customer_orders
FROM sequenced
