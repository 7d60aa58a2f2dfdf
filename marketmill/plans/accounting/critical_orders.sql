WITH reconciled AS (FROM $financial_reconciliation)
SELECT 'delivered_no_payment' AS reason, order_id, order_status, item_total, payment_total, amount_difference
FROM reconciled WHERE anomaly_delivered_no_payment
UNION ALL (
    SELECT 'large_difference', order_id, order_status, item_total, payment_total, amount_difference
    FROM reconciled WHERE amount_difference > 50 ORDER BY amount_difference DESC, order_id LIMIT 5
)
