-- with: delivery_fact
SELECT * FROM (
  SELECT 'placed' AS stage, 1 AS stage_no, count(order_purchase_timestamp) AS order_cnt, 100.0 * count(order_purchase_timestamp) / count(*) AS pct_of_placed FROM delivery_fact
  UNION ALL SELECT 'approved', 2, count(order_approved_at), 100.0 * count(order_approved_at) / count(*) FROM delivery_fact
  UNION ALL SELECT 'shipped', 3, count(order_delivered_carrier_date), 100.0 * count(order_delivered_carrier_date) / count(*) FROM delivery_fact
  UNION ALL SELECT 'delivered', 4, count(order_delivered_customer_date), 100.0 * count(order_delivered_customer_date) / count(*) FROM delivery_fact
)
