SELECT *, coalesce(payment_value = 0, false) AS anomaly_zero_amount,
       coalesce(payment_value < 0, false) AS anomaly_negative_amount,
       coalesce(payment_type = 'credit_card' AND payment_installments = 0, false) AS anomaly_zero_installments,
       coalesce(payment_type = 'not_defined', false) AS anomaly_invalid_type,
       anomaly_zero_amount OR anomaly_zero_installments OR anomaly_invalid_type AS is_suspicious
FROM order_payments
