-- The rows on which both columns of a numeric pair are present.
SELECT dataset, column_a, column_b, try_cast(x AS DOUBLE) AS x, try_cast(y AS DOUBLE) AS y
FROM $cell_pairs JOIN $column_pairs USING (dataset, column_a, column_b)
WHERE both_numeric AND x IS NOT NULL AND y IS NOT NULL
