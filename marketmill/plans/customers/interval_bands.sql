SELECT band, count(order_id) AS order_count, count(DISTINCT customer_unique_id) AS customer_count
FROM (VALUES ('same_day', 0, 0), ('very_short', 0, 1), ('very_long', 365, 2147483647)) bands(band, shortest, longest)
LEFT JOIN $customer_order_intervals ON days_between_orders BETWEEN shortest AND longest
GROUP BY band
