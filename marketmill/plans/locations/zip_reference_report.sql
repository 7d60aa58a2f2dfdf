SELECT count(*) AS total_rows, count(DISTINCT zip_code_prefix) AS distinct_prefixes,
       count(DISTINCT state) AS distinct_states,
       count(*) FILTER (data_quality = 'High') AS high_rows,
       (round_even(1000 * high_rows / nullif(total_rows, 0), 0) / 10)::DECIMAL(4, 1) AS high_pct,
       count(*) FILTER (data_quality = 'Medium') AS medium_rows,
       (round_even(1000 * medium_rows / nullif(total_rows, 0), 0) / 10)::DECIMAL(4, 1) AS medium_pct,
       count(*) FILTER (data_quality = 'Low') AS low_rows,
       (round_even(1000 * low_rows / nullif(total_rows, 0), 0) / 10)::DECIMAL(4, 1) AS low_pct
FROM $zip_code_reference
