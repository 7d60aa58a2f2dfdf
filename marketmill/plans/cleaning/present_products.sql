-- The products with NaN as null and the column names corrected.
SELECT product_id, product_category_name,
       if(isnan(COLUMNS('_length|_qty|_weight_g|_cm')), NULL, COLUMNS('_length|_qty|_weight_g|_cm'))
FROM (SELECT * RENAME (product_name_lenght AS product_name_length,
                       product_description_lenght AS product_description_length) FROM products)
