WITH g AS (
  SELECT CAST(geolocation_zip_code_prefix AS INTEGER) AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
         min(geolocation_city) AS city, min(geolocation_state) AS state
  FROM geolocation GROUP BY 1
)
SELECT c.customer_id, CAST(c.customer_zip_code_prefix AS INTEGER) AS zip_code_prefix, g.lat, g.lng,
       coalesce(g.city, 'unknown') AS city, coalesce(g.state, 'unknown') AS state
FROM customers c LEFT JOIN g ON g.zip = CAST(c.customer_zip_code_prefix AS INTEGER)
