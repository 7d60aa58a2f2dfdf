-- The unblocked products, each with the medians that would fill its gaps.
SELECT * REPLACE (coalesce(product_category_name, 'unknown') AS product_category_name),
       median(product_name_length) OVER () AS name_median,
       median(product_description_length) OVER () AS description_median,
       CASE WHEN is_baby THEN median(product_weight_g) OVER same_group END AS weight_median,
       CASE WHEN is_baby THEN median(product_length_cm) OVER same_group END AS length_median,
       CASE WHEN is_baby THEN median(product_height_cm) OVER same_group END AS height_median,
       CASE WHEN is_baby THEN median(product_width_cm) OVER same_group END AS width_median
FROM (SELECT *, lower(product_category_name) = 'bebes' AS is_baby FROM $present_products)
WHERE product_id <> 'deadbeefdeadbeefdeadbeefdeadbeef'
WINDOW same_group AS (PARTITION BY is_baby)
