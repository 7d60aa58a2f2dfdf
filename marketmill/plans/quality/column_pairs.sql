-- Every two columns of one raw table, the left one first.
SELECT dataset, a.column_name AS column_a, b.column_name AS column_b, a.data_type = b.data_type AS same_type,
       a.kind IN ('integer', 'decimal', 'float') AND b.kind IN ('integer', 'decimal', 'float') AS both_numeric
FROM $raw_columns a JOIN $raw_columns b USING (dataset)
WHERE a.position < b.position
