SELECT o.*, anomaly_delivered_no_payment AS is_gift_order,
       CASE WHEN is_gift_order THEN 'acquisition_marketing' END AS gift_reason,
       anomaly_many_payments AS has_fragmented_vouchers
FROM shop_orders o JOIN $financial_reconciliation USING (order_id)
WHERE o.order_status IS DISTINCT FROM 'shipped' OR NOT anomaly_no_items
