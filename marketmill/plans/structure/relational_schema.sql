WITH links AS (
    FROM $foreign_key_discovery
), containments AS (
    SELECT table_a AS dataset, column_a AS column_name, table_b AS parent FROM links
    WHERE distinct_a > 0 AND only_in_a = 0
    UNION ALL
    SELECT table_b, column_b, table_a FROM links WHERE distinct_b > 0 AND only_in_b = 0
), parents AS (
    SELECT dataset, column_name, string_agg(parent, ',' ORDER BY parent) AS parent_tables FROM containments GROUP BY ALL
)
SELECT dataset, column_name, position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       null_count > 0 AS is_nullable, is_unique,
       is_unique AND null_count = 0 AND column_name LIKE '%id%' AS is_primary_key, parent_tables
FROM $column_counts LEFT JOIN parents USING (dataset, column_name)
