-- with: delivery_fact
WITH days AS (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM shop_orders
), marked AS (
  SELECT order_purchase_timestamp::DATE AS day, unnest([
    {'flag': 'payment_missing', 'hit': is_payment_missing = 1},
    {'flag': 'delivered_without_items', 'hit': order_status = 'delivered' AND order_id NOT IN (SELECT order_id FROM order_items)},
    {'flag': 'delivered_without_timestamp', 'hit': order_status = 'delivered' AND order_delivered_customer_date IS NULL},
    {'flag': 'late', 'hit': is_on_time = 0},
    {'flag': 'invalid_order', 'hit': is_valid_order = 0}]) AS f
  FROM delivery_fact
), counts AS (
  SELECT d.day, n.flag, count(m.day) AS order_cnt, count(*) FILTER (WHERE m.f.hit) AS flagged_cnt
  FROM days d CROSS JOIN (VALUES ('payment_missing'), ('delivered_without_items'), ('delivered_without_timestamp'),
                                 ('late'), ('invalid_order')) n(flag)
  LEFT JOIN marked m ON m.day = d.day AND m.f.flag = n.flag GROUP BY 1, 2
), watched AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY flag ORDER BY day) > 28 THEN avg(flagged_cnt) OVER (
    PARTITION BY flag ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS baseline
  FROM counts
)
SELECT day, flag, order_cnt, flagged_cnt, baseline, coalesce(flagged_cnt > 3 * CASE WHEN baseline < 1 THEN 1 ELSE baseline END, FALSE) AS alert
FROM watched
