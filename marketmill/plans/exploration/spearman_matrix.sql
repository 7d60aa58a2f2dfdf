WITH ranks AS (
    SELECT dataset, column_a, column_b,
           rank() OVER (PARTITION BY dataset, column_a, column_b ORDER BY x)
               + (count(*) OVER (PARTITION BY dataset, column_a, column_b, x) - 1) / 2 AS a,
           rank() OVER (PARTITION BY dataset, column_a, column_b ORDER BY y)
               + (count(*) OVER (PARTITION BY dataset, column_a, column_b, y) - 1) / 2 AS b
    FROM $number_pairs
)
SELECT dataset, column_a, column_b, count(a) AS pair_count,
       CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS spearman_rho
FROM $column_pairs LEFT JOIN ranks USING (dataset, column_a, column_b)
WHERE both_numeric
GROUP BY dataset, column_a, column_b
