-- The item rows, each with whether the warehouse takes it.
SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) = 1
              AND greatest(length(order_id), length(product_id), length(seller_id)) <= 50 AS loads
FROM order_items
