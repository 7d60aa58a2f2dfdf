SELECT zip_code_prefix, state, canonical_city_name, avg_latitude, avg_longitude, coordinate_samples,
       city_name_variations, data_quality
FROM $zip_code_reference
