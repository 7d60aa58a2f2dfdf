SELECT customer_id, customer_unique_id, customer_zip_code_prefix, original_city_name, standardized_city_name,
       customer_state, city_name_standardized
FROM $enrich_customers
