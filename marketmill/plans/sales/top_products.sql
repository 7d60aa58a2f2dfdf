SELECT row_number() OVER (ORDER BY sum(price) DESC, product_id)::INT AS position, product_id, product_category_name,
       product_category_name_english, count(*) AS total_orders, sum(price)::DECIMAL(20, 2) AS total_revenue,
       avg(price)::DOUBLE AS avg_price, sum(price)::DOUBLE / count(*) AS revenue_per_order
FROM $catalogued_items
GROUP BY product_id, product_category_name, product_category_name_english
QUALIFY position <= 10
