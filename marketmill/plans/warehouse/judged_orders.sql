-- The prepared orders, each with whether the warehouse takes it.
SELECT *, (greatest(length(order_id), length(customer_id)) > 50 OR length(order_status) > 20) IS NOT TRUE AS loads
FROM $advanced_financial_cleaning
