SELECT * FROM (
    SELECT count(*) AS total_products, count(*) FILTER (anomaly_missing_physical_dimensions) AS missing_dimensions,
           count(*) FILTER (anomaly_implausible_density) AS implausible_density,
           count(*) FILTER (suspected_mm_units) AS suspected_mm_units,
           count(*) FILTER (suspected_kg_weight) AS suspected_kg_weight
    FROM $product_quality_analysis
) POSITIONAL JOIN (
    SELECT count(*) AS total_reviews, count(*) FILTER (anomaly_review_before_purchase) AS before_purchase,
           count(*) FILTER (is_silent_review) AS silent,
           count(*) FILTER (anomaly_negative_review_after_cancellation) AS negative_after_cancellation,
           count(*) FILTER (no_seller_response) AS unanswered, count(*) FILTER (slow_seller_response) AS slow_responses
    FROM $review_quality_analysis
)
