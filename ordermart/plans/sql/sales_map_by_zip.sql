-- with: order_item_fact, geo_dimension
SELECT f.geo_key AS zip_code_prefix, any_value(g.lat) AS lat, any_value(g.lng) AS lng,
       coalesce(any_value(g.city), 'unknown') AS city, coalesce(any_value(g.state), 'unknown') AS state,
       count(DISTINCT f.order_id) AS order_cnt, count(DISTINCT f.customer_key) AS buyer_cnt,
       sum(f.item_price + f.freight_value) AS gmv
FROM order_item_fact f LEFT JOIN geo_dimension g ON g.zip_code_prefix = f.geo_key
WHERE f.order_status = 'delivered' GROUP BY f.geo_key
