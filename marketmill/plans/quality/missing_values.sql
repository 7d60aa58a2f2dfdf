SELECT dataset, column_name, null_count AS missing_count, row_count AS total_rows,
       (round_even(10000 * null_count / row_count, 0) / 100)::DECIMAL(5, 2) AS missing_pct,
       CASE WHEN missing_pct > 50 THEN 'CRITICAL' WHEN missing_pct > 20 THEN 'HIGH'
            WHEN missing_pct > 5 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM $column_counts
WHERE null_count > 0
