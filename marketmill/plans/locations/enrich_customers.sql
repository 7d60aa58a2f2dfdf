SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city AS original_city_name,
       coalesce(canonical_city_name, customer_city) AS standardized_city_name, customer_state,
       canonical_city_name IS NOT NULL AND canonical_city_name IS DISTINCT FROM customer_city AS city_name_standardized,
       avg_latitude, avg_longitude, coordinate_samples AS geo_coordinate_samples, data_quality AS geo_data_quality,
       lat_spread_km, lon_spread_km
FROM shop_customers
LEFT JOIN $zip_code_reference ON zip_code_prefix = customer_zip_code_prefix AND state = customer_state
