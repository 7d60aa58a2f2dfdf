WITH stripped AS (
    SELECT *, regexp_replace(seller_city, '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g') AS bare FROM sellers
), flagged AS (
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, canonical_city_name,
           coalesce(regexp_full_match(bare, '\p{Nd}+'), false) AS anomaly_numeric_city,
           coalesce(contains(seller_city, '/') OR contains(seller_city, '\'), false) AS anomaly_contains_slashes,
           coalesce(contains(seller_city, ','), false) AS anomaly_contains_commas,
           coalesce(contains(lower(seller_city), 'brasil'), false) AS anomaly_contains_brasil,
           coalesce(length(bare) < 3, false) AS anomaly_too_short,
           coalesce(contains(seller_city, '  ') OR contains(seller_city, ' / '), false) AS anomaly_extra_spaces,
           canonical_city_name IS NOT NULL AND canonical_city_name IS DISTINCT FROM seller_city
               AS has_canonical_mismatch
    FROM stripped LEFT JOIN $zip_code_reference ON zip_code_prefix = seller_zip_code_prefix AND state = seller_state
)
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, canonical_city_name,
       list_sum([UNPACK(COLUMNS('anomaly_|_mismatch')::INT)])::INT AS total_anomaly_flags, COLUMNS('anomaly_|_mismatch')
FROM flagged
