-- The result of the default statement: revenue by customer state and month.
SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       count(DISTINCT order_id) AS order_count, sum(price)::DECIMAL(20, 2) AS revenue
FROM $judged_items i JOIN $judged_orders o USING (order_id) JOIN $judged_customers c USING (customer_id)
WHERE i.loads AND o.loads AND c.loads AND order_status IN ('delivered', 'shipped', 'approved')
GROUP BY ALL
