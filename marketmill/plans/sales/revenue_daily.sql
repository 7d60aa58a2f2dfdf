SELECT purchase_date, sum(price)::DECIMAL(20, 2) AS daily_revenue FROM $sold_items GROUP BY ALL
