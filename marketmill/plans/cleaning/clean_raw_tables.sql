WITH cleaned AS (
    SELECT dataset, list(value ORDER BY position) AS cells
    FROM $raw_cells WHERE dataset NOT IN ('products', 'order_reviews') GROUP BY dataset, row_no
    UNION
    SELECT 'order_reviews', [UNPACK(COLUMNS(*)::VARCHAR)] FROM $filled_reviews
    UNION
    SELECT 'products', [UNPACK(COLUMNS(* EXCLUDE (product_category_name_english))::VARCHAR)]
    FROM $products_with_translations
), raw_tables AS (
    SELECT dataset, max(row_count) AS original_rows, sum(null_count)::BIGINT AS missing_cells_before
    FROM $column_counts GROUP BY dataset
)
SELECT dataset, original_rows, count(cells) AS cleaned_rows, original_rows - count(cells) AS removed_rows,
       missing_cells_before, coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS missing_cells_after
FROM raw_tables LEFT JOIN cleaned USING (dataset)
GROUP BY dataset, original_rows, missing_cells_before
