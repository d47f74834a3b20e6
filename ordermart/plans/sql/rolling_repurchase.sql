WITH po AS (
  SELECT c.customer_unique_id AS person, o.order_purchase_timestamp::DATE AS d
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
), days AS (SELECT order_purchase_timestamp::DATE AS d FROM shop_orders), bounds AS (SELECT last_day((min(d) + 90)::DATE) AS first_snap, max(d) AS max_date FROM days),
snaps AS (
  SELECT DISTINCT last_day(d) AS s FROM days, bounds WHERE last_day(d) BETWEEN bounds.first_snap AND bounds.max_date
), per AS (
  SELECT snaps.s, po.person, count(po.person) AS n FROM snaps LEFT JOIN po ON po.d > snaps.s - 90 AND po.d <= snaps.s
  GROUP BY snaps.s, po.person
)
SELECT 'rolling_90d' AS window_type, s AS snapshot_date, count(person) AS user_cnt,
       count(*) FILTER (WHERE n >= 2) AS repurchase_user_cnt,
       round(100 * (count(*) FILTER (WHERE n >= 2))::DECIMAL(38,10) / nullif(count(person), 0), 4)::DOUBLE AS repurchase_pct
FROM per GROUP BY s
