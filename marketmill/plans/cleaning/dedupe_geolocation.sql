SELECT geolocation_zip_code_prefix, if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
       if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng, geolocation_city, geolocation_state,
       count(*) AS copies
FROM geolocation GROUP BY ALL
