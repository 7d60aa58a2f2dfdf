-- The orders that count as sales.
SELECT * FROM shop_orders WHERE order_status IN ('delivered', 'shipped', 'approved')
