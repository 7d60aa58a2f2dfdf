WITH counted AS (
    SELECT count(*) AS total_rows, round_even(100 * sum(total_anomaly_flags) / count(*), 0) / 100 AS avg_flags,
           count(*) FILTER (total_anomaly_flags > 0) AS flagged_rows,
           count(nullif(COLUMNS('^(anomaly_.*|has_.*)'), false)) AS "\1_rows"
    FROM $seller_location_anomalies
), shared AS (
    SELECT *, (round_even(10000 * COLUMNS('^(flagged|anomaly_.*|has_.*)_rows') / nullif(total_rows, 0), 0) / 100)
                  ::DECIMAL(5, 2) AS "\1_pct"
    FROM counted
)
SELECT total_rows, avg_flags, COLUMNS('flagged'), COLUMNS('numeric'), COLUMNS('slashes'), COLUMNS('commas'),
       COLUMNS('brasil'), COLUMNS('too_short'), COLUMNS('spaces'), COLUMNS('mismatch')
FROM shared
