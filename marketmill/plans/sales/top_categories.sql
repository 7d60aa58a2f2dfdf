SELECT row_number() OVER (ORDER BY sum(price) DESC, product_category_name_english)::INT AS position,
       product_category_name_english, count(*) AS total_orders, sum(price)::DECIMAL(20, 2) AS total_revenue,
       avg(price)::DOUBLE AS avg_price
FROM $catalogued_items
GROUP BY product_category_name_english
QUALIFY position <= 10
