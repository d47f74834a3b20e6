-- with: seller_scd2, order_item_fact, delivery_fact, review_fact
WITH i AS (SELECT f.*, s.seller_id FROM order_item_fact f JOIN seller_scd2 s ON s.seller_key = f.seller_key),
so AS (SELECT DISTINCT seller_id, order_id FROM i),
ot AS (
  SELECT so.seller_id, count(*) FILTER (WHERE d.is_on_time = 1) AS on_t, count(d.is_on_time) AS known
  FROM so JOIN delivery_fact d ON d.order_id = so.order_id GROUP BY so.seller_id
), rv AS (
  SELECT so.seller_id, avg(r.review_score) AS av
  FROM so JOIN (SELECT DISTINCT order_id, review_id, review_score FROM review_fact) r ON r.order_id = so.order_id
  GROUP BY so.seller_id
), sales AS (
  SELECT seller_id, count(*) FILTER (WHERE order_status = 'delivered') AS n,
         count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS o,
         coalesce(sum(item_price + freight_value) FILTER (WHERE order_status = 'delivered'), 0) AS g
  FROM i GROUP BY seller_id
)
SELECT sales.seller_id, sales.n AS delivered_item_cnt, sales.o AS delivered_order_cnt, sales.g AS gmv,
       CASE WHEN coalesce(ot.known, 0) = 0 THEN NULL ELSE round(100 * ot.on_t::DECIMAL(38,10) / ot.known, 2)::DOUBLE END AS on_time_pct,
       rv.av AS avg_score
FROM sales LEFT JOIN ot ON ot.seller_id = sales.seller_id LEFT JOIN rv ON rv.seller_id = sales.seller_id
