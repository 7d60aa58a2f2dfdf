SELECT order_id, o.order_status, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       customer_unique_id, customer_state, standardized_city_name, coalesce(item_count, 0) AS item_count,
       coalesce(total_price, 0)::DECIMAL(20, 2) AS total_price,
       coalesce(total_freight, 0)::DECIMAL(20, 2) AS total_freight, payment_total,
       floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INT
           AS transit_days,
       order_delivered_customer_date > order_estimated_delivery_date AS is_late, review_score
FROM shop_orders o
JOIN $financial_reconciliation USING (order_id)
LEFT JOIN $standardize_customers USING (customer_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS review_score FROM $scored_reviews GROUP BY order_id) USING (order_id)
