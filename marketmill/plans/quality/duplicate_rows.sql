WITH whole_rows AS (
    SELECT dataset, list(value ORDER BY position) AS cells FROM $raw_cells GROUP BY dataset, row_no
)
SELECT dataset, count(cells) AS row_count, count(cells) - count(DISTINCT cells) AS duplicate_rows,
       (round_even(10000 * duplicate_rows / nullif(row_count, 0), 0) / 100)::DECIMAL(5, 2) AS duplicate_pct
FROM (SELECT DISTINCT dataset FROM $raw_columns) LEFT JOIN whole_rows USING (dataset)
GROUP BY dataset
