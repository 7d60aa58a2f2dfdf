WITH samples AS (
    SELECT dataset, column_name, array_to_string(list(value ORDER BY value)[:3], ', ') AS samples
    FROM $raw_cells
    WHERE regexp_matches(column_name, 'date|time') AND value IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, column_name, kind, non_null_count, null_count, distinct_count,
       regexp_matches(column_name, 'date|time') AS is_date_like, samples
FROM $column_counts LEFT JOIN samples USING (dataset, column_name)
