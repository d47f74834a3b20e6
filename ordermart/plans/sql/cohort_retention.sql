WITH po AS (
  SELECT DISTINCT c.customer_unique_id AS person, o.order_purchase_timestamp::DATE AS d
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
), firsts AS (SELECT person, min(d) AS cohort_date FROM po GROUP BY person),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date),
pairs AS (
  SELECT s.cohort_date, n.n, s.cohort_size FROM sizes s CROSS JOIN (VALUES (7), (30), (90)) n(n)
  WHERE s.cohort_date + n.n <= (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders)
), ret AS (
  SELECT p.cohort_date, p.n, count(DISTINCT f.person) AS retained
  FROM pairs p JOIN firsts f ON f.cohort_date = p.cohort_date
  JOIN po ON po.person = f.person AND po.d = p.cohort_date + p.n
  GROUP BY p.cohort_date, p.n
)
SELECT p.cohort_date, CAST(p.n AS INTEGER) AS n, p.cohort_size, coalesce(r.retained, 0) AS retained_cnt,
       round(100 * coalesce(r.retained, 0)::DECIMAL(38,10) / p.cohort_size, 4)::DOUBLE AS retention_pct
FROM pairs p LEFT JOIN ret r ON r.cohort_date = p.cohort_date AND r.n = p.n
