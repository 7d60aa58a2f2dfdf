SELECT DISTINCT product_id, product_category_name, product_category_name_english,
       coalesce(product_name_length, name_median) AS product_name_length,
       coalesce(product_description_length, description_median) AS product_description_length,
       product_photos_qty,
       coalesce(product_weight_g, weight_median) AS product_weight_g,
       coalesce(product_length_cm, length_median) AS product_length_cm,
       coalesce(product_height_cm, height_median) AS product_height_cm,
       coalesce(product_width_cm, width_median) AS product_width_cm
FROM $product_medians LEFT JOIN category_translation USING (product_category_name)
