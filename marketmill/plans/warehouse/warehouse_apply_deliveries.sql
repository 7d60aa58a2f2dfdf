WITH records AS MATERIALIZED (
    SELECT r.*, table_name, len(fields) = width AND list_count(texts[:required]) = required AS is_sound,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS numbers
    FROM $record_fields r
    JOIN (VALUES ('orders', '/orders.csv', 8, 2), ('customers', '/customers.csv', 5, 2),
                 ('payments', '/order_payments.csv', 5, 2), ('reviews', '/order_reviews.csv', 7, 1)
         ) kinds(table_name, file_name, width, required) ON ends_with(file_path, file_name)
    WHERE record_no <> 0
), judged AS MATERIALIZED (
    SELECT *, is_sound AND (table_name <> 'payments' OR try_cast(numbers[2] AS INT) IS NOT NULL) AS accepted
    FROM records
), new_orders AS MATERIALIZED (
    SELECT * EXCLUDE (record_id) FROM (
        SELECT *, NULL::BIGINT AS record_id FROM shop_orders
        UNION ALL
        SELECT texts[1], texts[2], texts[3], times[4], times[5], times[6], times[7], times[8], record_id
        FROM judged WHERE accepted AND table_name = 'orders'
    ) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY record_id DESC) = 1
), new_customers AS MATERIALIZED (
    SELECT * EXCLUDE (record_id) FROM (
        SELECT *, NULL::BIGINT AS record_id FROM shop_customers
        UNION ALL
        SELECT texts[1], texts[2], numbers[3], texts[4], texts[5], record_id
        FROM judged WHERE accepted AND table_name = 'customers'
    ) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY record_id DESC) = 1
), new_payments AS MATERIALIZED (
    FROM order_payments
    UNION ALL
    SELECT DISTINCT texts[1], try_cast(numbers[2] AS INT), texts[3], try_cast(numbers[4] AS INT),
           if(regexp_full_match(texts[5], '[+-]?[0-9]+(\.[0-9]{1,2})?'), try_cast(texts[5] AS DECIMAL(10, 2)), NULL)
    FROM judged WHERE accepted AND table_name = 'payments'
), new_reviews AS MATERIALIZED (
    FROM order_reviews
    UNION ALL
    SELECT texts[1], texts[2], try_cast(numbers[3] AS INT), texts[4], texts[5], times[6], times[7]
    FROM judged WHERE accepted AND table_name = 'reviews'
), quarantined AS MATERIALIZED (
    SELECT table_name, count(*) AS total FROM judged WHERE NOT accepted GROUP BY table_name
)
SELECT reloaded.*, coalesce(total, 0) AS quarantined_records
FROM (
    WITH shop_orders AS (FROM new_orders), shop_customers AS (FROM new_customers),
         order_payments AS (FROM new_payments), order_reviews AS (FROM new_reviews)
    FROM $warehouse_load
) reloaded
LEFT JOIN quarantined USING (table_name)
