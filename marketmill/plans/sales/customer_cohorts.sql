-- The month of each customer record's first order, of any status.
SELECT customer_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month
FROM shop_orders GROUP BY customer_id
