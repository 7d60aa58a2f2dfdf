WITH prefixes AS (
    SELECT 'shop_customers' AS to_table, customer_zip_code_prefix AS zip_code_prefix FROM shop_customers
    UNION ALL SELECT 'sellers', seller_zip_code_prefix FROM sellers
), commonest AS (
    SELECT to_table, zip_code_prefix, count(*) AS row_count
    FROM prefixes WHERE zip_code_prefix IS NOT NULL GROUP BY to_table, zip_code_prefix
    QUALIFY row_number() OVER (PARTITION BY to_table ORDER BY count(*) DESC, zip_code_prefix) <= 10
)
SELECT 'zip_code_reference' AS from_table, to_table, 'canonical_city_name,avg_latitude,avg_longitude' AS columns_to_add,
       count(*) AS matched_keys, sum(row_count)::BIGINT AS matched_rows
FROM commonest SEMI JOIN $zip_code_reference USING (zip_code_prefix)
GROUP BY to_table
