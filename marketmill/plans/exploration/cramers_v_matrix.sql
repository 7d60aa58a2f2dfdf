WITH pairs AS (
    SELECT dataset, column_a, column_b, row_number() OVER (ORDER BY column_a, column_b) AS pair
    FROM $column_pairs
    WHERE regexp_matches(column_a, 'zip_code|_city|_state|payment_(sequential|type|installments)')
      AND regexp_matches(column_b, 'zip_code|_city|_state|payment_(sequential|type|installments)')
), observed AS (
    SELECT pair, x, y, count(*) AS seen
    FROM pairs JOIN $cell_pairs USING (dataset, column_a, column_b)
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT pair, sum(seen)::BIGINT AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS c FROM observed GROUP BY pair
), full_table AS (
    SELECT pair, coalesce(seen, 0) AS seen, x_total * y_total / n AS expected
    FROM (SELECT pair, x, sum(seen) AS x_total FROM observed GROUP BY ALL)
    JOIN (SELECT pair, y, sum(seen) AS y_total FROM observed GROUP BY ALL) USING (pair)
    JOIN sizes USING (pair)
    LEFT JOIN observed USING (pair, x, y)
), corrected AS (
    SELECT pair, greatest(0, sum(pow(seen - expected, 2) / expected) / n - (r - 1) * (c - 1) / (n - 1)) AS phi,
           least(r - pow(r - 1, 2) / (n - 1), c - pow(c - 1, 2) / (n - 1)) - 1 AS divisor
    FROM full_table JOIN sizes USING (pair)
    WHERE n > 1
    GROUP BY pair, n, r, c
)
SELECT dataset, column_a, column_b, coalesce(n, 0) AS pair_count, coalesce(r, 0) AS levels_a,
       coalesce(c, 0) AS levels_b, CASE WHEN divisor > 0 THEN sqrt(phi / divisor) END AS cramers_v
FROM pairs LEFT JOIN sizes USING (pair) LEFT JOIN corrected USING (pair)
