WITH persons AS (
    SELECT customer_unique_id, count(*) AS order_count,
           coalesce(sum(order_payment_amount), 0)::DECIMAL(20, 2) AS total_amount,
           (sum(order_payment_amount) * 100)::BIGINT / (count(order_payment_amount) * 100) AS avg_amount
    FROM $order_payment_details GROUP BY customer_unique_id
)
SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_unique_id) <= 10 AS top_by_total,
       row_number() OVER (ORDER BY order_count DESC, customer_unique_id) <= 10 AS top_by_count,
       row_number() OVER (ORDER BY avg_amount DESC, customer_unique_id) <= 10 AS top_by_avg
FROM persons
