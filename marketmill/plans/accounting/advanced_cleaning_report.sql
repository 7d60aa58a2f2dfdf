WITH kept AS (
    FROM $advanced_financial_cleaning
), payments AS (
    FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM shop_orders EXCEPT SELECT order_id FROM kept)
), counters AS (
    SELECT (SELECT count(*) FROM shop_orders) AS orders_before, count(*) AS orders_after,
           count(*) FILTER (is_gift_order) AS gift_orders,
           count(*) FILTER (has_fragmented_vouchers) AS fragmented_orders,
           (SELECT count(*) FROM payments WHERE payment_type = 'credit_card' AND payment_installments = 0)
               AS installments_corrected,
           (SELECT count(*) FROM payments WHERE payment_type = 'not_defined') AS payment_types_corrected
    FROM kept
)
SELECT *, orders_before - orders_after AS orders_removed FROM counters
