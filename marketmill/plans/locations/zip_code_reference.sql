WITH samples AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_state AS state, geolocation_city AS city,
           geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation
    WHERE zip_code_prefix IS NOT NULL AND state IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lng)
), canonical AS (
    SELECT zip_code_prefix, state, city AS canonical_city_name
    FROM samples WHERE city IS NOT NULL GROUP BY zip_code_prefix, state, city
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix, state ORDER BY count(*) DESC, city) = 1
)
SELECT zip_code_prefix, state, canonical_city_name, avg(lat) AS avg_latitude, avg(lng) AS avg_longitude,
       min(lat) AS min_latitude, max(lat) AS max_latitude, min(lng) AS min_longitude, max(lng) AS max_longitude,
       coalesce(stddev_samp(lat), 0) AS latitude_stddev, coalesce(stddev_samp(lng), 0) AS longitude_stddev,
       count(*) AS coordinate_samples, count(DISTINCT city) AS city_name_variations,
       round_even((max(lat) - min(lat)) * 111 * 100, 0) / 100 AS lat_spread_km,
       round_even((max(lng) - min(lng)) * 111 * cos(radians(avg(lat))) * 100, 0) / 100 AS lon_spread_km,
       CASE WHEN count(*) >= 50 THEN 'High' WHEN count(*) >= 10 THEN 'Medium' ELSE 'Low' END AS data_quality
FROM samples LEFT JOIN canonical USING (zip_code_prefix, state)
GROUP BY zip_code_prefix, state, canonical_city_name
