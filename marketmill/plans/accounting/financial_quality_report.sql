WITH sole_items AS (
    FROM order_items QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
), sole_payments AS (
    FROM $clean_payments
)
SELECT count(*) AS total_orders, count(*) FILTER (NOT anomaly_no_items) AS orders_with_items,
       count(*) FILTER (NOT anomaly_no_payment) AS orders_with_payments,
       count(*) FILTER (anomaly_delivered_no_payment) AS delivered_orders_without_payment,
       count(*) FILTER (anomaly_amount_mismatch) AS amount_mismatches,
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM sole_items) AS duplicates_removed_items,
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM sole_payments) AS duplicates_removed_payments,
       (SELECT count(*) FROM sole_payments WHERE payment_value = 0) AS zero_amount_payments,
       delivered_orders_without_payment AS critical_anomalies_investigation_needed
FROM $financial_reconciliation
