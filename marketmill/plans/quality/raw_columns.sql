-- Every column of the raw tables, with its position and kind.
SELECT table_name AS dataset, column_name, ordinal_position::INT AS position, data_type,
       CASE WHEN data_type = 'VARCHAR' THEN 'text'
            WHEN data_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN data_type LIKE 'DECIMAL%' THEN 'decimal'
            WHEN data_type = 'DOUBLE' THEN 'float'
            ELSE 'timestamp' END AS kind
FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'order_items', 'order_payments', 'order_reviews', 'shop_customers',
                     'sellers', 'products', 'geolocation', 'category_translation')
