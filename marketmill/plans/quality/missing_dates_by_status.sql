WITH gaps AS (
    SELECT order_status, count(*) AS status_orders,
           count(*) - count(order_approved_at) AS order_approved_at,
           count(*) - count(order_delivered_carrier_date) AS order_delivered_carrier_date,
           count(*) - count(order_delivered_customer_date) AS order_delivered_customer_date
    FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status
)
SELECT order_status, column_name, missing_count, status_orders
FROM gaps UNPIVOT (
    missing_count FOR column_name IN (order_approved_at, order_delivered_carrier_date, order_delivered_customer_date))
WHERE missing_count > 0
