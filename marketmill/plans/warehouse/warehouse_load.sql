WITH judged(table_name, control, loads) AS (
    SELECT 'customers', city_name_standardized::INT, loads FROM $judged_customers
    UNION ALL SELECT 'orders', is_gift_order::INT, loads FROM $judged_orders
    UNION ALL SELECT 'payments', payment_value, loads FROM $judged_payments
    UNION ALL
    SELECT 'sellers', was_standardized::INT,
           (length(seller_id) > 50 OR length(seller_state) > 2
            OR greatest(length(original_city_name), length(standardized_city_name)) > 100) IS NOT TRUE
    FROM $enrich_sellers
    UNION ALL
    SELECT 'products', try_cast(round(product_weight_g) AS INT),
           length(product_id) <= 50
               AND greatest(length(product_category_name), length(product_category_name_english)) <= 100
    FROM $products_with_translations
    UNION ALL SELECT 'order_items', price, loads FROM $judged_items
    UNION ALL
    SELECT 'reviews', review_score,
           greatest(length(review_id), length(order_id)) <= 50 AND coalesce(review_score, 1) BETWEEN 1 AND 5
    FROM $clean_reviews
)
SELECT table_name, count(*) FILTER (loads) AS loaded_rows, count(*) FILTER (NOT loads) AS rejected_rows,
       coalesce(sum(control) FILTER (loads), 0)::DECIMAL(20, 2) AS control_total
FROM unnest(['customers', 'sellers', 'products', 'orders', 'order_items', 'payments', 'reviews']) names(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
