WITH activity AS (
    SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM $valid_orders JOIN shop_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM activity
), moves AS (
    SELECT month, is_first, was_active
    FROM (SELECT *, month = min(month) OVER (PARTITION BY person) AS is_first FROM activity)
    FULL JOIN (SELECT person, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM activity)
        USING (person, month)
)
SELECT month, count(is_first) AS active_customers, count(*) FILTER (is_first) AS new_customers,
       count(is_first) FILTER (was_active) AS retained_customers,
       active_customers - new_customers - retained_customers AS reactivated_customers,
       count(was_active) FILTER (is_first IS NULL) AS churned_customers,
       100 * churned_customers / nullif(count(was_active), 0) AS churn_rate_percent
FROM calendar LEFT JOIN moves USING (month)
GROUP BY month
