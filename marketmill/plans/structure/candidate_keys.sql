WITH candidates AS (
    SELECT dataset, 'single' AS kind, [column_name] AS members FROM $raw_columns
    UNION ALL
    SELECT dataset, 'pair', [column_a, column_b] FROM $column_pairs WHERE column_a LIKE '%id%' AND column_b LIKE '%id%'
    UNION ALL
    VALUES ('shop_orders', 'fact', ['order_id', 'customer_id', 'order_delivered_carrier_date']),
           ('order_items', 'fact', ['order_id', 'order_item_id', 'shipping_limit_date']),
           ('order_reviews', 'fact', ['review_id', 'order_id', 'review_creation_date'])
), keyed_rows AS (
    SELECT k.dataset, members, list(value ORDER BY position) AS key_values, bool_or(value IS NULL) AS has_null
    FROM (SELECT *, unnest(members) AS column_name FROM candidates) k JOIN $raw_cells USING (dataset, column_name)
    GROUP BY k.dataset, members, row_no
)
SELECT dataset, kind, array_to_string(members, ',') AS column_names,
       count(key_values) - count(DISTINCT key_values) AS surplus_rows, count(*) FILTER (has_null) AS null_rows,
       surplus_rows = 0 AND (kind <> 'single' OR null_rows = 0) AS holds
FROM candidates LEFT JOIN keyed_rows USING (dataset, members)
GROUP BY dataset, kind, members
