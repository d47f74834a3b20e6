WITH lonely AS (SELECT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id))
SELECT order_status, count(*) AS order_cnt, 100.0 * count(*) / (SELECT count(*) FROM lonely) AS pct FROM lonely GROUP BY order_status
