SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS order_count,
       count(previous_order_timestamp) AS repeat_order_count
FROM $customer_order_intervals WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
