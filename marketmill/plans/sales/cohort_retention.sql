WITH periods AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_purchase_timestamp::DATE)::INT AS period_number,
           count(DISTINCT customer_id) AS customer_count
    FROM $valid_orders JOIN $customer_cohorts USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT *, arg_min(customer_count, period_number) OVER (PARTITION BY cohort_month) AS cohort_size,
       (round(10000 * customer_count / cohort_size) / 100)::DECIMAL(20, 2) AS retention_rate
FROM periods
