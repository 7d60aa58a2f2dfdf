SELECT dataset, column_a, column_b, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS pearson_r
FROM $column_pairs LEFT JOIN $number_pairs USING (dataset, column_a, column_b)
WHERE both_numeric
GROUP BY dataset, column_a, column_b
