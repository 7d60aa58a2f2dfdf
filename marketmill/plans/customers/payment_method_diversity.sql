SELECT method_count, count(*) AS customer_count
FROM (SELECT count(DISTINCT payment_type)::INT AS method_count FROM $order_payment_details GROUP BY customer_unique_id)
GROUP BY method_count
