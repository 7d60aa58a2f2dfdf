-- Every cell of the raw tables as text, with NaN as null.
WITH listed AS (
    SELECT 'shop_orders' AS dataset, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM shop_orders
    UNION ALL SELECT 'order_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_items
    UNION ALL SELECT 'order_payments', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_payments
    UNION ALL SELECT 'order_reviews', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_reviews
    UNION ALL SELECT 'shop_customers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM shop_customers
    UNION ALL SELECT 'sellers', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sellers
    UNION ALL SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM products
    UNION ALL SELECT 'geolocation', [UNPACK(COLUMNS(*)::VARCHAR)] FROM geolocation
    UNION ALL SELECT 'category_translation', [UNPACK(COLUMNS(*)::VARCHAR)] FROM category_translation
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY dataset, cells) AS row_no FROM listed
)
SELECT dataset, row_no, column_name, position, data_type, kind,
       CASE WHEN kind = 'float' AND cells[position] LIKE '%nan' THEN NULL
            WHEN kind = 'float' AND cells[position] = '-0.0' THEN '0.0'
            ELSE cells[position] END AS value
FROM numbered JOIN $raw_columns USING (dataset)
