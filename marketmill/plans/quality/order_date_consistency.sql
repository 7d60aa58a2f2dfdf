WITH stages AS (
    SELECT order_status = 'delivered' AS done, order_purchase_timestamp AS bought, order_approved_at AS approved,
           order_delivered_carrier_date AS sent, order_delivered_customer_date AS arrived,
           order_estimated_delivery_date AS promised,
           bought IS NOT NULL AND approved IS NOT NULL AND sent IS NOT NULL AND arrived IS NOT NULL AS complete,
           floor((epoch_us(arrived) - epoch_us(bought)) / 86400e6)::BIGINT AS transit
    FROM shop_orders
), counters AS (
    SELECT count(*) FILTER (complete AND (bought > approved OR approved > sent OR sent > arrived))
               AS date_order_violations,
           count(*) FILTER (complete AND sent > arrived) AS carrier_after_delivery,
           count(*) FILTER (done) AS total_delivered_orders,
           count(*) FILTER (done AND arrived IS NULL) AS delivered_without_date,
           count(*) FILTER (done AND arrived > promised) AS late_deliveries,
           count(*) FILTER (done AND transit > 30) AS long_transit_times,
           count(*) FILTER (done AND sent < approved) AS timestamp_logic_errors,
           count(*) FILTER (done AND arrived < sent) AS delivery_sequence_issues,
           count(*) FILTER (done AND NOT (complete AND promised IS NOT NULL)) AS missing_critical_data,
           coalesce(max(transit) FILTER (done), 0) AS longest_transit_time,
           nullif(total_delivered_orders, 0) AS base
    FROM stages
)
SELECT * EXCLUDE (base),
       (round_even(10000 * late_deliveries / base, 0) / 100)::DECIMAL(5, 2) AS late_pct,
       (round_even(10000 * long_transit_times / base, 0) / 100)::DECIMAL(5, 2) AS long_transit_pct,
       (round_even(10000 * timestamp_logic_errors / base, 0) / 100)::DECIMAL(5, 2) AS logic_error_pct
FROM counters
