WITH days AS (SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS d FROM shop_orders),
periods AS (
  SELECT 'week' AS period_type, date_trunc('week', d)::DATE AS a, (date_trunc('week', d) + INTERVAL 6 DAY)::DATE AS b FROM days
  UNION SELECT 'month', date_trunc('month', d)::DATE, last_day(d) FROM days
  UNION SELECT 'quarter', date_trunc('quarter', d)::DATE, (date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE FROM days
  UNION SELECT 'last_30_days', (d - 29)::DATE, d FROM days
), bought AS (
  SELECT c.customer_unique_id AS person, o.order_purchase_timestamp::DATE AS d, min(o.order_purchase_timestamp::DATE) OVER (PARTITION BY c.customer_unique_id) AS first_day
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
)
SELECT period_type, a AS first_day, b AS last_day, count(person) AS order_cnt, count(DISTINCT person) AS buyer_cnt,
       count(DISTINCT person) FILTER (WHERE first_day BETWEEN a AND b) AS new_buyer_cnt
FROM periods LEFT JOIN bought ON bought.d BETWEEN a AND b GROUP BY ALL
