WITH measured AS (
    SELECT product_id, product_category_name, product_photos_qty AS photos, product_weight_g AS g,
           product_length_cm AS l, product_height_cm AS h, product_width_cm AS w,
           CASE WHEN l > 0 AND h > 0 AND w > 0 AND g > 0 THEN g / (l * h * w) END AS density,
           coalesce(product_category_name IN ('cds_dvds_musicals', 'dvds_blu_ray', 'electronics', 'audio', 'telephony',
                                              'computers', 'computers_accessories', 'pc_gamer'), false) AS digital,
           if(density > 50000 AND l < 5, 10, 1) AS stretch, if(density < 10 AND g > 1000, 1000, 1) AS load_factor
    FROM $present_products
)
SELECT product_id, product_category_name, g * load_factor AS product_weight_g, l * stretch AS product_length_cm,
       h * stretch AS product_height_cm, w * stretch AS product_width_cm,
       CASE WHEN l > 0 AND h > 0 AND w > 0 THEN l * h * w * pow(stretch, 3) END AS volume_cm3,
       density * load_factor / pow(stretch, 3) AS density_g_per_cm3,
       digital AS is_digital_product,
       NOT digital AND l + h + w IS NULL AS anomaly_missing_physical_dimensions,
       NOT digital AND coalesce(g = 0, false) AS anomaly_zero_weight_physical_product,
       coalesce(density > 20, false) AS anomaly_implausible_density,
       coalesce(density < 0.001 AND g > 100, false) AS anomaly_suspiciously_low_density,
       photos IS NULL OR photos = 0 AS anomaly_no_photos,
       product_category_name IS NULL AS anomaly_missing_translation,
       stretch > 1 AS suspected_mm_units, load_factor > 1 AS suspected_kg_weight
FROM measured
