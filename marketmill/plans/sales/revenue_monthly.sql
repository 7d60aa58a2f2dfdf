SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, sum(price)::DECIMAL(20, 2) AS monthly_revenue
FROM $sold_items GROUP BY ALL
