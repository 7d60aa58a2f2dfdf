-- The persons with a known total, also in whole cents.
SELECT *, (total_payment_amount * 100)::BIGINT AS cents
FROM $customer_payment_rank WHERE total_payment_amount IS NOT NULL
