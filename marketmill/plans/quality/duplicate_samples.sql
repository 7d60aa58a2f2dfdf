SELECT * FROM $dedupe_geolocation WHERE copies > 1
ORDER BY copies DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
LIMIT 6
