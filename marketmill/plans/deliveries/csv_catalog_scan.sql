WITH records AS (
    FROM $record_fields WHERE ends_with(file_path, '.csv')
), headers AS (
    SELECT file_path, len(fields) AS width, generate_subscripts(fields, 1)::INT AS position,
           unnest(fields) AS column_name
    FROM records WHERE record_no = 0
), cells AS (
    SELECT h.*, len(r.fields) = width AS fits, CASE WHEN fits THEN r.texts[position] END AS value
    FROM headers h LEFT JOIN records r ON r.file_path = h.file_path AND r.record_no <> 0
)
SELECT file_path, split_part(file_path, '/', -1)[:-5] AS dataset, position, column_name,
       CASE WHEN count(value) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) AND count(try_cast(value AS BIGINT)) = count(value)
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (fits) AS row_count, count(*) FILTER (NOT fits) AS malformed_records,
       row_count - count(value) AS missing_count
FROM cells GROUP BY file_path, position, column_name
