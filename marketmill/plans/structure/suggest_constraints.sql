WITH counts AS (FROM $column_counts)
SELECT dataset, column_name, 'not_null' AS constraint_type FROM counts WHERE column_name LIKE '%id%' AND null_count = 0
UNION ALL
SELECT dataset, column_name, 'unique' FROM counts WHERE column_name LIKE '%id%' AND is_unique
UNION ALL
SELECT dataset, column_name, 'non_negative'
FROM counts ANTI JOIN (FROM $raw_numbers WHERE value < 0) USING (dataset, column_name)
WHERE kind IN ('integer', 'decimal', 'float') AND regexp_matches(column_name, 'price|amount|freight|quantity|count')
