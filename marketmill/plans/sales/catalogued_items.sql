-- The item rows of known products, with both names of their category.
SELECT product_id, product_category_name, product_category_name_english, price
FROM order_items
JOIN (SELECT DISTINCT product_id, product_category_name FROM products) USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM category_translation) USING (product_category_name)
