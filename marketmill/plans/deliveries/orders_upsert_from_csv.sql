WITH versions AS (
    SELECT *, NULL::BIGINT AS source_record_id FROM shop_orders
    UNION ALL
    SELECT texts[1], texts[2], texts[3], times[4], times[5], times[6], times[7], times[8], record_id
    FROM $record_fields
    WHERE ends_with(file_path, '/orders.csv') AND record_no <> 0 AND len(fields) = 8 AND texts[1] IS NOT NULL
)
SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_record_id DESC) = 1
