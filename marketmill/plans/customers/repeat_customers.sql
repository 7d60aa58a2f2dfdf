WITH persons AS (
    SELECT customer_unique_id, count(*) AS order_count, sum(gap) / count(gap) AS avg_interval,
           (count(gap) * sum(gap * gap) - sum(gap) * sum(gap)) / nullif(count(gap) * (count(gap) - 1), 0)
               AS interval_variance
    FROM (SELECT *, days_between_orders::BIGINT AS gap FROM $customer_order_intervals)
    GROUP BY customer_unique_id HAVING count(*) > 1
)
SELECT *, row_number() OVER (ORDER BY order_count DESC, customer_unique_id) <= 10 AS top_by_count,
       row_number() OVER (ORDER BY avg_interval, customer_unique_id) <= 10
           AND avg_interval IS NOT NULL AS shortest_gap,
       row_number() OVER (ORDER BY avg_interval DESC, customer_unique_id) <= 10
           AND avg_interval IS NOT NULL AS longest_gap,
       row_number() OVER (ORDER BY interval_variance, customer_unique_id) <= 10
           AND interval_variance IS NOT NULL AS most_regular,
       row_number() OVER (ORDER BY interval_variance DESC, customer_unique_id) <= 10
           AND interval_variance IS NOT NULL AS least_regular
FROM persons
