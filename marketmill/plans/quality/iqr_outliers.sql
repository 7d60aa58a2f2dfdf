-- Money is compared in whole cents.
WITH numbers AS (
    SELECT dataset, column_name, if(kind = 'decimal', 100, 1) AS scale,
           if(kind = 'decimal', round(value * 100), value) AS x
    FROM $raw_numbers
), fences AS (
    SELECT dataset, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers GROUP BY dataset, column_name
)
SELECT dataset, column_name, count(*) FILTER (x < low OR x > high) AS outlier_count,
       (round_even(10000 * outlier_count / count(*), 0) / 100)::DECIMAL(5, 2) AS outlier_pct,
       low / scale AS lower_bound, high / scale AS upper_bound, min(x) / scale AS min_value, max(x) / scale AS max_value
FROM numbers JOIN fences USING (dataset, column_name)
GROUP BY dataset, column_name, low, high, scale
HAVING outlier_count > 0
