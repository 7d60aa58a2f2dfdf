-- Each monthly cohort of persons, with the sorted lifetime values whose median is estimated.
WITH first_orders AS (
    SELECT customer_unique_id, date_trunc('month', min(order_purchase_timestamp))::DATE AS cohort_month
    FROM shop_orders JOIN shop_customers USING (customer_id) GROUP BY customer_unique_id
), spend AS (
    SELECT customer_unique_id, sum(price) AS ltv
    FROM $sold_items JOIN shop_customers USING (customer_id)
    WHERE purchase_date IS NOT NULL AND price IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT cohort_month, list(ltv ORDER BY ltv) AS lifetime_values
FROM spend JOIN first_orders USING (customer_unique_id)
GROUP BY cohort_month
