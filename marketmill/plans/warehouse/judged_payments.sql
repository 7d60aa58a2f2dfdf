-- The prepared payments, each with whether the warehouse takes it.
SELECT order_id, if(payment_type = 'not_defined', 'voucher', payment_type) AS payment_type, payment_value,
       (length(order_id) > 50 OR length(payment_type) > 20) IS NOT TRUE AS loads
FROM order_payments
WHERE order_id NOT IN (SELECT order_id FROM shop_orders EXCEPT SELECT order_id FROM $advanced_financial_cleaning)
