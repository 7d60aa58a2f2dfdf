-- Rows, nulls and distinct values of every raw column.
SELECT c.*, count(row_no) AS row_count, count(value) AS non_null_count, count(row_no) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       coalesce(count(DISTINCT value) / nullif(count(row_no), 0), 0) AS distinct_ratio,
       count(DISTINCT value) = count(value) AND count(row_no) - count(value) <= 1 AS is_unique
FROM $raw_columns c LEFT JOIN $raw_cells USING (dataset, column_name)
GROUP BY ALL
