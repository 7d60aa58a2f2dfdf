WITH numbers AS (
    SELECT dataset, column_name, min(value) AS low, max(value) AS high,
           bool_and(try_cast(value AS FLOAT)::DOUBLE IS NOT DISTINCT FROM value) AS survives
    FROM $raw_numbers GROUP BY ALL
), texts AS (
    SELECT dataset, column_name, avg(len(regexp_extract_all(value, '[^\t-\r\x85\pZ]+'))) AS words,
           bool_or(regexp_matches(value, '[ _-]')) AS separated
    FROM $raw_cells WHERE kind = 'text' AND value IS NOT NULL GROUP BY ALL
)
SELECT dataset, column_name, distinct_ratio,
       CASE WHEN non_null_count = 0 THEN NULL
            WHEN kind = 'integer' AND low >= 0 THEN
                CASE WHEN high <= 255 THEN 'uint8' WHEN high <= 65535 THEN 'uint16'
                     WHEN high <= 4294967295 THEN 'uint32' ELSE 'uint64' END
            WHEN kind = 'integer' THEN
                CASE WHEN low >= -128 AND high <= 127 THEN 'int8' WHEN low >= -32768 AND high <= 32767 THEN 'int16'
                     WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int32' ELSE 'int64' END
            WHEN kind = 'float' AND survives THEN 'float32'
            WHEN kind = 'text' AND distinct_ratio < 0.5 THEN 'category' END AS narrow_type,
       words AS average_word_count, coalesce(words > 1.5 AND separated, false) AS split_candidate
FROM $column_counts LEFT JOIN numbers USING (dataset, column_name) LEFT JOIN texts USING (dataset, column_name)
