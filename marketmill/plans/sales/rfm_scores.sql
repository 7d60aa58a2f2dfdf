WITH measures AS (
    SELECT customer_id, (DATE '2025-01-01' - max(purchase_date))::INT AS recency_days, count(*) AS frequency,
           sum(price)::DECIMAL(20, 2) AS monetary
    FROM $sold_items GROUP BY customer_id
)
SELECT *, ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id)::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_segment,
       row_number() OVER (ORDER BY monetary DESC, customer_id) <= 20 AS in_top_20
FROM measures
