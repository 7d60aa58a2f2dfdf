SELECT cohort_month, count(*) AS cohort_size, avg(ltv)::DOUBLE AS avg_ltv, median(ltv::DOUBLE) AS median_ltv,
       sum(ltv)::DECIMAL(20, 2) AS total_cohort_ltv
FROM (SELECT customer_id, sum(price) AS ltv FROM $sold_items GROUP BY customer_id)
JOIN $customer_cohorts USING (customer_id)
GROUP BY cohort_month
