-- The customer dimension, each row with whether the warehouse takes it.
SELECT *, (greatest(length(customer_id), length(customer_unique_id)) > 50 OR length(customer_state) > 2
           OR greatest(length(original_city_name), length(standardized_city_name)) > 100) IS NOT TRUE AS loads
FROM $enrich_customers
