SELECT dataset, d.row_count, count(*)::INT AS column_count,
       count(*) FILTER (kind IN ('integer', 'decimal', 'float'))::INT AS numeric_columns,
       count(*) FILTER (kind = 'text')::INT AS string_columns,
       sum(null_count)::BIGINT AS missing_cells,
       (round_even(10000 * missing_cells / nullif(d.row_count * count(*), 0), 0) / 100)::DECIMAL(5, 2) AS missing_pct,
       count(*) FILTER (null_count > 0)::INT AS columns_with_missing,
       duplicate_rows, duplicate_pct
FROM $column_counts c JOIN $duplicate_rows d USING (dataset)
GROUP BY dataset, d.row_count, duplicate_rows, duplicate_pct
