WITH parties AS (
    SELECT 'customers' AS entity, city_name_standardized AS changed, * FROM $enrich_customers
    UNION ALL BY NAME
    SELECT 'sellers' AS entity, was_standardized AS changed, * FROM $enrich_sellers
)
SELECT entity, count(changed) AS total_rows, count(*) FILTER (changed) AS standardized_rows,
       (round_even(10000 * standardized_rows / nullif(total_rows, 0), 0) / 100)::DECIMAL(5, 2) AS standardized_pct,
       count(DISTINCT original_city_name) AS cities_before, count(DISTINCT standardized_city_name) AS cities_after,
       count(avg_latitude) AS located_rows,
       (round_even(10000 * located_rows / nullif(total_rows, 0), 0) / 100)::DECIMAL(5, 2) AS located_pct,
       avg(geo_coordinate_samples) AS avg_samples, count(*) FILTER (geo_data_quality = 'High') AS high_rows,
       count(*) FILTER (geo_data_quality = 'Medium') AS medium_rows,
       count(*) FILTER (geo_data_quality = 'Low') AS low_rows
FROM (VALUES ('customers'), ('sellers')) entities(entity) LEFT JOIN parties USING (entity)
GROUP BY entity
