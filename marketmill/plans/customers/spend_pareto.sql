WITH running AS (
    SELECT *, row_number() OVER biggest_first AS position, sum(cents) OVER biggest_first AS so_far,
           nullif(sum(cents) OVER (), 0) AS everything
    FROM $person_spend
    WINDOW biggest_first AS (ORDER BY cents DESC, customer_unique_id)
)
SELECT customer_unique_id, position, total_payment_amount, (so_far * 0.01)::DECIMAL(20, 2) AS cumulative_amount,
       100 * so_far / everything AS cumulative_percentage, coalesce(cumulative_percentage <= 80, false) AS within_80
FROM running
