SELECT r_score, f_score, count(*) AS customer_count FROM $rfm_scores GROUP BY ALL
