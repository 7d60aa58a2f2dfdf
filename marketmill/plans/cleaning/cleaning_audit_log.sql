WITH blocked AS (
    SELECT 'products' AS dataset, product_id, count(*) AS blocked_rows
    FROM products WHERE product_id = 'deadbeefdeadbeefdeadbeefdeadbeef' GROUP BY product_id
), imputable AS (
    SELECT is_baby, unnest(['global', 'global', 'category', 'category', 'category', 'category']) AS scope,
           unnest(['product_name_length', 'product_description_length', 'product_weight_g',
                   'product_length_cm', 'product_height_cm', 'product_width_cm']) AS detail,
           unnest([product_name_length, product_description_length, product_weight_g,
                   product_length_cm, product_height_cm, product_width_cm]) AS value,
           unnest([name_median, description_median, weight_median, length_median, height_median, width_median]) AS used
    FROM $product_medians
    -- The global medians are logged even without any product.
    UNION ALL VALUES (NULL, 'global', 'product_name_length', NULL, NULL),
                     (NULL, 'global', 'product_description_length', NULL, NULL)
)
SELECT dataset, 'drop_duplicates' AS action, 'all_columns' AS detail,
       removed_rows - coalesce(blocked_rows, 0) AS removed, 0::BIGINT AS filled, NULL::DOUBLE AS median_value
FROM $clean_raw_tables LEFT JOIN blocked USING (dataset) WHERE removed > 0
UNION ALL
SELECT dataset, 'remove_product_id', product_id, blocked_rows, 0, NULL FROM blocked
UNION ALL
SELECT 'products', 'impute_' || scope || '_median', detail, 0, count(used) FILTER (value IS NULL), max(used)
FROM imputable WHERE scope = 'global' OR is_baby GROUP BY scope, detail
