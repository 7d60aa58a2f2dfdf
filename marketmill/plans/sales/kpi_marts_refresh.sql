WITH marts(dashboard, mart, row_count, amount) AS (
    SELECT 'sales', 'revenue_by_period', count(*), sum(revenue) FILTER (grain = 'day') FROM $revenue_by_period
    UNION ALL SELECT 'sales', 'revenue_yoy', count(*), sum(monthly_revenue) FROM $revenue_yoy
    UNION ALL SELECT 'sales', 'top_products', count(*), sum(total_revenue) FROM $top_products
    UNION ALL SELECT 'sales', 'top_categories', count(*), sum(total_revenue) FROM $top_categories
    UNION ALL SELECT 'customer', 'new_vs_returning', count(*), sum(customer_count)::BIGINT FROM $new_vs_returning
    UNION ALL SELECT 'customer', 'headline_metrics', count(*), sum(total_revenue) FROM $headline_metrics
    UNION ALL SELECT 'customer', 'rfm_grid', count(*), sum(customer_count)::BIGINT FROM $rfm_grid
    UNION ALL SELECT 'cohort', 'cohort_retention', count(*), sum(customer_count)::BIGINT FROM $cohort_retention
    UNION ALL SELECT 'cohort', 'retention_matrix', count(*), sum(cohort_size)::BIGINT FROM $retention_matrix
    UNION ALL SELECT 'cohort', 'cohort_ltv', count(*), sum(total_cohort_ltv) FROM $cohort_ltv
)
SELECT dashboard, mart, row_count, coalesce(amount, 0)::DECIMAL(20, 2) AS control_total FROM marts
