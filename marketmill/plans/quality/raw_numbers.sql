-- Every present numeric cell of the raw tables.
SELECT dataset, row_no, column_name, position, kind, try_cast(value AS DOUBLE) AS value
FROM $raw_cells
WHERE kind IN ('integer', 'decimal', 'float') AND value IS NOT NULL
