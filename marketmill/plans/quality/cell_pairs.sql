-- Every two cells of one raw row, the left one first.
WITH cells AS MATERIALIZED (FROM $raw_cells)
SELECT a.dataset, a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
FROM cells a JOIN cells b USING (row_no)
WHERE a.position < b.position
