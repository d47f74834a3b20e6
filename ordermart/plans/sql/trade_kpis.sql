-- with: seller_scd2, order_item_fact, delivery_fact
WITH t AS (
  SELECT coalesce(sum(item_price + freight_value), 0) AS gmv, count(DISTINCT order_id) AS delivered_order_cnt
  FROM order_item_fact WHERE order_status = 'delivered'
)
SELECT t.gmv, t.delivered_order_cnt, (SELECT count(DISTINCT customer_key) FROM delivery_fact) AS buyer_cnt,
       CASE WHEN t.delivered_order_cnt = 0 THEN NULL ELSE (floor((2 * CAST(t.gmv * 100 AS HUGEINT) + t.delivered_order_cnt) / (2 * t.delivered_order_cnt)) / 100.0)::DOUBLE END AS aov
FROM t
