WITH retention AS (
    FROM $cohort_retention
), grid AS (
    SELECT *, unnest(generate_series(0, (SELECT max(period_number) FROM retention))) AS period_number
    FROM (SELECT DISTINCT cohort_month, cohort_size FROM retention)
)
SELECT cohort_month, cohort_size, list(retention_rate::DOUBLE ORDER BY period_number) AS retention_rates
FROM grid LEFT JOIN retention USING (cohort_month, cohort_size, period_number)
GROUP BY ALL
