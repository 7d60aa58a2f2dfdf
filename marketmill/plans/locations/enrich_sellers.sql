SELECT seller_id, seller_zip_code_prefix, seller_city AS original_city_name,
       CASE WHEN anomaly_numeric_city OR NOT (anomaly_contains_slashes OR anomaly_contains_commas)
                THEN coalesce(s.canonical_city_name, seller_city)
            ELSE regexp_replace(split_part(seller_city, if(anomaly_contains_slashes, '/', ','), 1),
                                '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') END AS standardized_city_name,
       seller_state,
       anomaly_numeric_city OR anomaly_contains_slashes OR anomaly_contains_commas OR has_canonical_mismatch
           AS was_standardized,
       anomaly_numeric_city, anomaly_contains_slashes, anomaly_contains_commas, anomaly_contains_brasil,
       anomaly_too_short, avg_latitude, avg_longitude, coordinate_samples AS geo_coordinate_samples,
       data_quality AS geo_data_quality, lat_spread_km, lon_spread_km
FROM $seller_location_anomalies s
LEFT JOIN $zip_code_reference ON zip_code_prefix = seller_zip_code_prefix AND state = seller_state
