WITH details AS (
    FROM $order_payment_details
), payers AS (
    SELECT count(*) AS n, sum(order_payment_amount) AS paid, coalesce(paid, 0)::DOUBLE AS spend
    FROM details GROUP BY customer_unique_id
)
SELECT count(*) AS customer_count, (SELECT count(*) FROM details) AS detail_count,
       coalesce(sum(paid), 0)::DECIMAL(20, 2) AS total_paid, avg(paid)::DOUBLE AS mean_per_customer,
       (SELECT avg(order_payment_amount)::DOUBLE FROM details) AS mean_per_detail,
       count(*) FILTER (paid = 0) AS zero_payers,
       CASE WHEN count(DISTINCT n) > 1 AND count(DISTINCT spend) > 1 THEN corr(n, spend) END AS count_spend_correlation
FROM payers
