SELECT 'day' AS grain, purchase_date AS period_start, daily_revenue AS revenue FROM $revenue_daily
UNION ALL SELECT 'month', purchase_month, monthly_revenue FROM $revenue_monthly
UNION ALL SELECT 'year', make_date(purchase_year, 1, 1), yearly_revenue FROM $revenue_yearly
