WITH months AS (
    SELECT *, lag(monthly_revenue, 12) OVER (ORDER BY purchase_month) AS earlier
    FROM $revenue_monthly WHERE purchase_month IS NOT NULL
)
SELECT year(m.purchase_month)::INT AS year, month(m.purchase_month)::INT AS month, m.monthly_revenue,
       m.earlier AS prev_year_revenue,
       (round(1000000 * (m.monthly_revenue - m.earlier) / nullif(100 * m.earlier, 0)) / 100)::DECIMAL(20, 2)
           AS yoy_growth_percent,
       p.monthly_revenue AS calendar_prev_revenue,
       (round(1000000 * (m.monthly_revenue - p.monthly_revenue) / nullif(100 * p.monthly_revenue, 0)) / 100)
           ::DECIMAL(20, 2) AS calendar_growth_percent
FROM months m LEFT JOIN months p ON p.purchase_month + INTERVAL 1 YEAR = m.purchase_month
