SELECT dataset, column_a, column_b, count(*) FILTER (x IS DISTINCT FROM y) AS differing_rows,
       differing_rows = 0 AS is_duplicate
FROM $column_pairs LEFT JOIN $cell_pairs USING (dataset, column_a, column_b)
WHERE same_type
GROUP BY dataset, column_a, column_b
