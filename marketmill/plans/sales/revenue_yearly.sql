SELECT year(purchase_date)::INT AS purchase_year, sum(price)::DECIMAL(20, 2) AS yearly_revenue
FROM $sold_items GROUP BY ALL
