-- with: seller_scd2, order_item_fact, review_fact, product_dimension
WITH s AS (
  SELECT product_key, count(*) AS n, count(DISTINCT order_id) AS o, sum(item_price + freight_value) AS g,
         sum(item_price) AS a, sum(freight_value) AS f
  FROM order_item_fact WHERE order_status = 'delivered' GROUP BY product_key
), pairs AS (
  SELECT i.product_key, count(*) AS rc, avg(r.review_score) AS av
  FROM order_item_fact i JOIN review_fact r ON r.order_id = i.order_id GROUP BY i.product_key
)
SELECT d.product_id, d.product_category_name_english AS category_en, d.product_category_name AS category_pt,
       coalesce(s.n, 0) AS sold_item_cnt, coalesce(s.o, 0) AS sold_order_cnt, coalesce(s.g, 0) AS product_gmv,
       coalesce(s.a, 0) AS product_amt, coalesce(s.f, 0) AS product_freight, coalesce(pairs.rc, 0) AS review_cnt,
       round(pairs.av::DECIMAL(20,10), 4)::DOUBLE AS avg_score
FROM product_dimension d LEFT JOIN s ON s.product_key = d.product_id LEFT JOIN pairs ON pairs.product_key = d.product_id
