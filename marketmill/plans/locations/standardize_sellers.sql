SELECT seller_id, seller_zip_code_prefix, original_city_name, standardized_city_name, seller_state, was_standardized
FROM $enrich_sellers
