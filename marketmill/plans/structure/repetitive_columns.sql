WITH counted AS (
    SELECT dataset, column_name,
           CASE WHEN kind = 'text' THEN value END AS text_value,
           CASE WHEN kind IN ('integer', 'decimal', 'float') THEN try_cast(value AS DOUBLE) END AS number_value,
           CASE WHEN kind = 'timestamp' THEN try_cast(value AS TIMESTAMP) END AS time_value,
           count(*) AS frequency
    FROM $raw_cells WHERE value IS NOT NULL GROUP BY dataset, column_name, kind, value
), repetitive AS (
    SELECT dataset, column_name, distinct_count FROM $column_counts WHERE distinct_count * 10 < row_count
)
SELECT dataset, column_name,
       row_number() OVER (PARTITION BY dataset, column_name
                          ORDER BY frequency DESC, text_value, number_value, time_value)::INT AS position,
       text_value, number_value, time_value, frequency, distinct_count
FROM counted JOIN repetitive USING (dataset, column_name)
QUALIFY position <= 5
