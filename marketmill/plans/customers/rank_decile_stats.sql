-- The cuts are kept in tenths of a rank, so that they are whole numbers.
WITH persons AS (
    SELECT *, row_number() OVER (ORDER BY payment_rank) - 1 AS place FROM $person_spend
), cuts AS (
    SELECT 10 * a.payment_rank + tenths % 10 * (b.payment_rank - a.payment_rank) AS cut
    FROM (SELECT k * (SELECT count(*) - 1 FROM persons) AS tenths FROM range(1, 10) deciles(k))
    JOIN persons a ON a.place = tenths // 10
    JOIN persons b ON b.place = (tenths + 9) // 10
), binned AS (
    SELECT cents, (SELECT count(*) FROM cuts WHERE cut < 10 * payment_rank)::INT AS rank_decile FROM persons
), fenced AS (
    SELECT *, quantile_cont(cents, 0.25) OVER decile AS low, quantile_cont(cents, 0.75) OVER decile AS high,
           cents BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM binned WINDOW decile AS (PARTITION BY rank_decile)
)
SELECT rank_decile, count(*) AS customer_count, avg(cents) / 100 AS mean, stddev_samp(cents) / 100 AS stddev,
       min(cents) / 100 AS min_value, low / 100 AS q1, median(cents) / 100 AS median, high / 100 AS q3,
       max(cents) / 100 AS max_value, min(cents) FILTER (inside) / 100 AS lower_whisker,
       max(cents) FILTER (inside) / 100 AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY rank_decile, low, high
