SELECT count(*) AS rows, count(DISTINCT customer_id) AS customer_ids, count(DISTINCT customer_unique_id) AS persons,
       round(count(*)::DECIMAL(38,10) / count(DISTINCT customer_unique_id), 4)::DOUBLE AS rows_per_person
FROM customers
