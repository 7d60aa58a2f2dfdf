-- The item rows of valid orders, each with its order.
SELECT *, order_purchase_timestamp::DATE AS purchase_date FROM $valid_orders JOIN order_items USING (order_id)
