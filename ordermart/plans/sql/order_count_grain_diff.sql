-- with: seller_scd2, order_item_fact, delivery_fact
WITH a AS (SELECT date_key, count(DISTINCT order_id) AS n FROM order_item_fact WHERE order_status = 'delivered' GROUP BY 1),
b AS (SELECT purchase_date_key AS date_key, count(*) AS n FROM delivery_fact WHERE order_status = 'delivered' GROUP BY 1)
SELECT coalesce(a.date_key, b.date_key) AS date_key, coalesce(a.n, 0) AS item_grain_cnt, coalesce(b.n, 0) AS order_grain_cnt
FROM a FULL JOIN b ON a.date_key = b.date_key WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
