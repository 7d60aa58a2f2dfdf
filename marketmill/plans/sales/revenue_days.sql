SELECT * FROM $revenue_daily
WHERE purchase_date IS NOT NULL AND daily_revenue IS NOT NULL ORDER BY purchase_date LIMIT 30
