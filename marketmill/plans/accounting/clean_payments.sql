SELECT order_id, payment_sequential, if(anomaly_invalid_type, 'voucher', payment_type) AS payment_type,
       if(anomaly_zero_installments, 1, payment_installments) AS payment_installments, payment_value,
       anomaly_zero_amount AS is_free_voucher, anomaly_zero_amount, anomaly_zero_installments
FROM $payment_anomalies
QUALIFY count(*) OVER (PARTITION BY order_id, payment_sequential) = 1
