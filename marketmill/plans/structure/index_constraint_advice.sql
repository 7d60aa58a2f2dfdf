SELECT dataset, column_name AS column_names, distinct_ratio AS cardinality_ratio,
       concat_ws(',', CASE WHEN column_name LIKE '%id%' THEN 'identifier' END,
                      CASE WHEN distinct_count * 100 > row_count THEN 'high_cardinality' END,
                      CASE WHEN regexp_matches(column_name, 'zip_code|state|city') THEN 'geographic' END,
                      CASE WHEN regexp_matches(column_name, 'date|status|category') THEN 'filter' END) AS reasons,
       CASE WHEN distinct_ratio = 1 AND column_name LIKE '%id%' THEN 'primary_key' WHEN distinct_ratio = 1 THEN 'unique'
            WHEN distinct_count * 10 > row_count THEN 'index' ELSE 'composite_part' END AS advice
FROM $column_counts
WHERE reasons <> ''
UNION ALL
SELECT dataset, d.column_name || ',' || s.column_name, NULL, NULL, 'composite'
FROM $raw_columns d JOIN $raw_columns s USING (dataset)
WHERE d.column_name LIKE '%date%' AND s.column_name LIKE '%status%'
