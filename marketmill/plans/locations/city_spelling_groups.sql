WITH RECURSIVE uses AS (
    SELECT geolocation_state AS state, geolocation_zip_code_prefix AS prefix, geolocation_city AS city, count(*) AS n
    FROM geolocation WHERE state IS NOT NULL AND prefix IS NOT NULL AND city IS NOT NULL GROUP BY ALL
), spellings AS (
    SELECT state, city, sum(n)::BIGINT AS sample_count FROM uses GROUP BY ALL
), links AS (
    SELECT DISTINCT state, a.city, b.city AS other FROM uses a JOIN uses b USING (state, prefix)
), reached AS (
    FROM links
    UNION
    SELECT r.state, r.city, l.other FROM reached r JOIN links l ON l.state = r.state AND l.city = r.other
), members AS (
    SELECT state, city, min(other) AS root FROM reached GROUP BY ALL
), summaries AS (
    SELECT state, root, first(city ORDER BY sample_count DESC, city) AS group_city,
           count(DISTINCT city) AS group_spellings, count(DISTINCT prefix) AS group_prefixes
    FROM members JOIN spellings USING (state, city) JOIN uses USING (state, city)
    GROUP BY state, root
)
SELECT state, city, sample_count, group_city, group_spellings, group_prefixes
FROM spellings JOIN members USING (state, city) JOIN summaries USING (state, root)
