SELECT purchase_date, count(*) AS item_count, sum(price)::DECIMAL(20, 2) AS daily_revenue
FROM $sold_items WHERE purchase_date IS NOT NULL GROUP BY purchase_date
