WITH billed AS (
    SELECT order_id, count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS total_price,
           coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS total_freight,
           coalesce(sum(price + freight_value), 0)::DECIMAL(20, 2) AS order_total
    FROM order_items GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payment_count, count(DISTINCT payment_type) AS payment_type_count,
           sum(payment_value) AS amount,
           coalesce(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types,
           max(payment_installments) AS max_installments
    FROM order_payments GROUP BY order_id
)
SELECT order_id, order_status, item_count, seller_count, total_price, total_freight, order_total, payment_count,
       payment_type_count, coalesce(amount, 0)::DECIMAL(20, 2) AS payment_total, payment_types, max_installments,
       coalesce(order_total, 0)::DECIMAL(20, 2) AS item_total,
       abs(item_total - payment_total)::DECIMAL(20, 2) AS amount_difference,
       item_count IS NULL AS anomaly_no_items, payment_count IS NULL AS anomaly_no_payment,
       amount_difference > 0.01 AS anomaly_amount_mismatch,
       coalesce(payment_count, 0) > 10 AS anomaly_many_payments, coalesce(item_count, 0) > 15 AS anomaly_many_items,
       coalesce(order_status = 'delivered' AND payment_count IS NULL, false) AS anomaly_delivered_no_payment
FROM shop_orders LEFT JOIN billed USING (order_id) LEFT JOIN paid USING (order_id)
