SELECT payment_type, count(*) AS order_count, coalesce(sum(order_payment_amount), 0)::DECIMAL(20, 2) AS total_amount,
       avg(order_payment_amount)::DOUBLE AS avg_amount
FROM $order_payment_details WHERE payment_type IS NOT NULL GROUP BY payment_type
