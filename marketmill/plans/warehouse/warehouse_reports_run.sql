WITH loaded_orders AS MATERIALIZED (FROM $judged_orders WHERE loads),
     loaded_items AS MATERIALIZED (FROM $judged_items WHERE loads),
     loaded_payments AS MATERIALIZED (FROM $judged_payments WHERE loads),
     loaded_customers AS MATERIALIZED (FROM $judged_customers WHERE loads),
     loaded_products AS MATERIALIZED (
         FROM $products_with_translations
         WHERE length(product_id) <= 50
           AND greatest(length(product_category_name), length(product_category_name_english)) <= 100
     )
SELECT report, row_count, coalesce(amount, 0)::DECIMAL(20, 2) AS control_total
FROM (
    WITH shop_orders AS (SELECT * EXCLUDE (loads) FROM loaded_orders),
         order_items AS (SELECT * EXCLUDE (loads) FROM loaded_items),
         order_payments AS (SELECT * EXCLUDE (loads) FROM loaded_payments),
         shop_customers AS (SELECT * EXCLUDE (loads) FROM loaded_customers),
         products AS (SELECT product_id, product_category_name FROM loaded_products),
         category_translation AS (SELECT product_category_name, product_category_name_english FROM loaded_products)
    SELECT mart AS report, row_count, control_total AS amount FROM $kpi_marts_refresh
    UNION ALL SELECT 'rfm_scores', count(*), sum(monetary) FILTER (r_score = 5) FROM $rfm_scores
    UNION ALL SELECT 'customer_payment_rank', count(*), sum(payment_rank)::BIGINT FROM $customer_payment_rank
    UNION ALL SELECT 'spend_pareto', count(*), sum(total_payment_amount) FILTER (within_80) FROM $spend_pareto
    UNION ALL SELECT 'rank_decile_stats', count(*), sum(outlier_count)::BIGINT FROM $rank_decile_stats
    UNION ALL SELECT 'payment_overview', count(*), sum(total_paid) FROM $payment_overview
    UNION ALL SELECT 'order_payment_details', count(*), sum(order_payment_amount) FROM $order_payment_details
    UNION ALL SELECT 'payment_method_summary', count(*), sum(total_amount) FROM $payment_method_summary
    UNION ALL SELECT 'customer_payment_summary', count(*), sum(order_count)::BIGINT FROM $customer_payment_summary
    UNION ALL SELECT 'payment_method_diversity', count(*), sum(customer_count)::BIGINT FROM $payment_method_diversity
    UNION ALL
    SELECT 'customer_order_intervals', count(*), sum(days_between_orders)::BIGINT FROM $customer_order_intervals
    UNION ALL SELECT 'interval_summary', count(*), sum(repeat_customers)::BIGINT FROM $interval_summary
    UNION ALL SELECT 'repeat_customers', count(*), sum(order_count)::BIGINT FROM $repeat_customers
    UNION ALL SELECT 'interval_bands', count(*), sum(order_count)::BIGINT FROM $interval_bands
    UNION ALL SELECT 'monthly_repeat_orders', count(*), sum(repeat_order_count)::BIGINT FROM $monthly_repeat_orders
    UNION ALL SELECT 'customer_histograms', count(*), sum(frequency)::BIGINT FROM $customer_histograms
    UNION ALL SELECT 'spend_density_curve', count(*), sum(point)::BIGINT FROM $spend_density_curve
)
