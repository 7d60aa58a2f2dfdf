WITH determinant_groups AS (
    SELECT dataset, column_a, column_b, x, count(DISTINCT y) AS dependents
    FROM $cell_pairs WHERE x IS NOT NULL GROUP BY ALL
)
SELECT dataset, column_a AS determinant, column_b AS dependent, count(x) AS group_count,
       count(*) FILTER (dependents <> 1) AS violating_groups, violating_groups = 0 AS holds
FROM $column_pairs LEFT JOIN determinant_groups USING (dataset, column_a, column_b)
GROUP BY dataset, column_a, column_b
