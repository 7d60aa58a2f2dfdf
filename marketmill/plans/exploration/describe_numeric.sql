SELECT dataset, column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM $raw_columns c LEFT JOIN $raw_numbers USING (dataset, column_name)
WHERE c.kind IN ('integer', 'decimal', 'float')
  AND column_name NOT IN ('order_item_id', 'payment_sequential') AND column_name NOT LIKE '%zip_code_prefix'
GROUP BY dataset, column_name
