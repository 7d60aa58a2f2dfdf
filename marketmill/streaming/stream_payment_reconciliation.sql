SELECT order_id, item_total, coalesce(payment_count, 0) AS payment_count, payment_total,
       (payment_total - item_total)::DECIMAL(20, 2) AS balance
FROM $financial_reconciliation WHERE anomaly_amount_mismatch
