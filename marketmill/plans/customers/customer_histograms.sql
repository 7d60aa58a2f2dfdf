-- Values are kept in hundredths, so that all arithmetic is on whole numbers.
WITH sequenced AS (
    FROM $customer_order_intervals
), observed(measure, bins, v) AS (
    SELECT 'spend', 50, cents FROM $person_spend
    UNION ALL SELECT 'order_count', 20, 100 * count(*) FROM sequenced GROUP BY customer_unique_id
    UNION ALL SELECT 'gap_days', 50, 100 * days_between_orders FROM sequenced WHERE days_between_orders IS NOT NULL
), edges AS (
    SELECT measure, bins, unnest(range(bins))::INT AS bin,
           min(v) - if(min(v) = max(v), 50, 0) AS low, max(v) + if(min(v) = max(v), 50, 0) AS high
    FROM observed GROUP BY measure, bins
)
SELECT measure, bin, (low + (high - low) * bin / bins) / 100 AS lower_edge,
       (low + (high - low) * (bin + 1) / bins) / 100 AS upper_edge,
       count(*) FILTER (least(bins * (v - low) // (high - low), bins - 1) = bin) AS frequency
FROM edges JOIN observed USING (measure, bins)
GROUP BY measure, bins, bin, low, high
