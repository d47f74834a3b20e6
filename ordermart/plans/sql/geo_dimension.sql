SELECT CAST(geolocation_zip_code_prefix AS INTEGER) AS zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, min(geolocation_city) AS city, min(geolocation_state) AS state
FROM geolocation GROUP BY 1
