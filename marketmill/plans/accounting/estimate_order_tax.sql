WITH billed AS (
    SELECT order_id, coalesce(sum(price), 0)::DECIMAL(20, 2) AS item_subtotal,
           coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight_subtotal
    FROM order_items GROUP BY order_id
), paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS payment_total
    FROM order_payments GROUP BY order_id
)
SELECT *, (payment_total - item_subtotal - freight_subtotal)::DECIMAL(20, 2) AS difference,
       greatest(difference, 0)::DECIMAL(20, 2) AS estimated_icms
FROM billed JOIN paid USING (order_id)
