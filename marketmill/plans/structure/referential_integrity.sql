WITH relations(dataset, column_name, parent_table) AS (
    VALUES ('order_items', 'order_id', 'shop_orders'), ('order_payments', 'order_id', 'shop_orders'),
           ('order_reviews', 'order_id', 'shop_orders'), ('shop_orders', 'customer_id', 'shop_customers'),
           ('order_items', 'product_id', 'products'), ('order_items', 'seller_id', 'sellers'),
           ('products', 'product_category_name', 'category_translation'),
           ('shop_customers', 'customer_zip_code_prefix', 'geolocation'),
           ('sellers', 'seller_zip_code_prefix', 'geolocation')
), cells AS MATERIALIZED (
    FROM $raw_cells
), parents AS (
    SELECT dataset AS parent_table, column_name, value, true AS known FROM cells
    UNION
    SELECT 'geolocation', unnest(['customer_zip_code_prefix', 'seller_zip_code_prefix']), zip_code_prefix::VARCHAR, true
    FROM $zip_code_reference
), children AS (
    SELECT dataset, column_name, parent_table, row_no, value, CASE WHEN known IS NULL THEN value END AS orphan
    FROM relations LEFT JOIN cells USING (dataset, column_name)
    LEFT JOIN parents USING (parent_table, column_name, value)
)
SELECT dataset AS child_table, column_name AS child_column, parent_table,
       count(DISTINCT orphan) AS orphan_values, count(orphan) AS orphan_rows, count(row_no) - count(value) AS null_rows,
       CASE WHEN orphan_rows = 0 THEN NULL
            WHEN parent_table = 'geolocation'
                THEN array_to_string(list_sort(list_distinct(list(try_cast(orphan AS BIGINT))))[:10], ',')
            ELSE array_to_string(list_sort(list_distinct(list(orphan)))[:10], ',') END AS sample_values
FROM children
GROUP BY dataset, column_name, parent_table
