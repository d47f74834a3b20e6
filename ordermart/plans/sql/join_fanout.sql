SELECT sum(n) AS rows, count(*) AS distinct_keys, sum(n)::DOUBLE / count(*) AS avg_rows_per_key, max(n) AS max_rows_per_key
FROM (SELECT geolocation_zip_code_prefix, count(*) AS n FROM geolocation GROUP BY 1)
