-- with: seller_scd2, order_item_fact, delivery_fact
WITH i AS (
  SELECT f.order_id, f.freight_value, s.seller_state, c.customer_state
  FROM order_item_fact f JOIN seller_scd2 s ON s.seller_key = f.seller_key
  JOIN shop_orders o ON o.order_id = f.order_id JOIN customers c ON c.customer_id = o.customer_id
  WHERE f.order_status = 'delivered'
), goods AS (
  SELECT seller_state, customer_state, count(*) AS item_cnt, count(DISTINCT order_id) AS order_cnt,
         sum(freight_value)::DOUBLE / count(*) AS freight_per_item
  FROM i GROUP BY 1, 2
), trips AS (
  SELECT l.seller_state, l.customer_state, avg(d.days_carrier_to_delivered) AS avg_transit_days,
         100::DOUBLE * count(*) FILTER (WHERE d.is_on_time = 1) / nullif(count(d.is_on_time), 0) AS on_time_pct
  FROM (SELECT DISTINCT order_id, seller_state, customer_state FROM i) l JOIN delivery_fact d ON d.order_id = l.order_id
  GROUP BY 1, 2
)
SELECT seller_state, customer_state, item_cnt, order_cnt, freight_per_item, avg_transit_days, on_time_pct
FROM goods JOIN trips USING (seller_state, customer_state)
