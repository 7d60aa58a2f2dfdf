WITH areas AS (
    SELECT zip_code_prefix, state, radians(avg_latitude) AS lat, radians(avg_longitude) AS lng FROM $zip_code_reference
), shipments AS (
    SELECT sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lng - b.lng) AS cosine,
           order_delivered_customer_date > order_estimated_delivery_date AS late,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS transit
    FROM (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL)
    JOIN shop_orders USING (order_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN areas a ON a.zip_code_prefix = customer_zip_code_prefix AND a.state = customer_state
    LEFT JOIN areas b ON b.zip_code_prefix = seller_zip_code_prefix AND b.state = seller_state
    WHERE order_status = 'delivered' AND late IS NOT NULL AND transit IS NOT NULL
)
SELECT if(cosine IS NULL, -1, floor(111 * degrees(acos(greatest(least(cosine, 1), -1))) / 250) * 250)::INT
           AS band_start_km,
       count(*) AS shipment_count, count(*) FILTER (late) AS late_count, avg(transit) AS avg_transit_days
FROM shipments GROUP BY ALL
