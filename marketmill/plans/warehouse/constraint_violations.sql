WITH keys(dataset, column_names, copies) AS (
    SELECT 'shop_orders', 'order_id', count(*) OVER (PARTITION BY order_id) FROM shop_orders
    UNION ALL SELECT 'shop_customers', 'customer_id', count(*) OVER (PARTITION BY customer_id) FROM shop_customers
    UNION ALL SELECT 'sellers', 'seller_id', count(*) OVER (PARTITION BY seller_id) FROM sellers
    UNION ALL SELECT 'products', 'product_id', count(*) OVER (PARTITION BY product_id) FROM products
    UNION ALL SELECT 'order_reviews', 'review_id', count(*) OVER (PARTITION BY review_id) FROM order_reviews
    UNION ALL SELECT 'order_items', 'order_id,order_item_id', count(*) OVER (PARTITION BY order_id, order_item_id)
              FROM order_items
    -- Keeps the rule of a table without rows.
    UNION ALL VALUES ('shop_orders', 'order_id', NULL), ('shop_customers', 'customer_id', NULL),
                     ('sellers', 'seller_id', NULL), ('products', 'product_id', NULL),
                     ('order_reviews', 'review_id', NULL), ('order_items', 'order_id,order_item_id', NULL)
), limits AS (
    SELECT dataset, column_name,
           CASE WHEN ends_with(column_name, '_id') THEN 50
                WHEN column_name IN ('customer_city', 'seller_city', 'product_category_name') THEN 100
                WHEN column_name IN ('order_status', 'payment_type') THEN 20
                WHEN column_name IN ('customer_state', 'seller_state') THEN 2 END AS longest
    FROM $raw_columns WHERE kind = 'text' AND dataset <> 'category_translation' AND longest IS NOT NULL
)
SELECT dataset, 'primary_key' AS rule_name, column_names, count(copies) AS checked_rows,
       count(*) FILTER (copies > 1) AS violations
FROM keys GROUP BY dataset, column_names
UNION ALL
SELECT dataset, 'max_length', column_name, count(row_no), count(*) FILTER (length(value) > longest)
FROM limits LEFT JOIN $raw_cells USING (dataset, column_name) GROUP BY dataset, column_name
UNION ALL
SELECT 'order_reviews', 'score_range', 'review_score', count(*), count(*) FILTER (review_score < 1 OR review_score > 5)
FROM order_reviews
