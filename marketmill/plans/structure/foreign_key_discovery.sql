WITH links AS (
    SELECT a.dataset AS table_a, b.dataset AS table_b, column_name
    FROM $raw_columns a JOIN $raw_columns b USING (column_name, data_type)
    WHERE a.dataset < b.dataset
), presence AS (
    SELECT table_a, table_b, column_name, value, bool_or(dataset = table_a) AS in_a, bool_or(dataset = table_b) AS in_b
    FROM links JOIN $raw_cells USING (column_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT table_a, column_name AS column_a, table_b, column_name AS column_b,
       count(*) FILTER (in_a) AS distinct_a, count(*) FILTER (in_b) AS distinct_b,
       count(*) FILTER (in_a AND NOT in_b) AS only_in_a, count(*) FILTER (in_b AND NOT in_a) AS only_in_b,
       CASE WHEN only_in_a = 0 THEN 'a_references_b' WHEN only_in_b = 0 THEN 'b_references_a'
            ELSE 'none' END AS relation,
       array_to_string((list(value ORDER BY value) FILTER (in_a AND NOT in_b))[:5], ',') AS sample_only_in_a
FROM links LEFT JOIN presence USING (table_a, table_b, column_name)
GROUP BY table_a, table_b, column_name
