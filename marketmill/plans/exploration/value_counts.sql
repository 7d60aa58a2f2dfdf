SELECT dataset, column_name, value, count(*) AS frequency,
       row_number() OVER (PARTITION BY dataset, column_name ORDER BY count(*) DESC, value)::INT AS position
FROM (SELECT dataset, column_name, value FROM $raw_cells)
WHERE column_name IN ('order_status', 'payment_type', 'review_score', 'customer_state', 'seller_state')
  AND value IS NOT NULL
GROUP BY dataset, column_name, value
QUALIFY position <= 5 OR column_name NOT IN ('customer_state', 'seller_state')
