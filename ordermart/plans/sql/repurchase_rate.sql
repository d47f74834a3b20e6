WITH po AS (
  SELECT c.customer_unique_id AS person, o.order_purchase_timestamp::DATE AS d
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
), per AS (SELECT person, count(*) AS n FROM po WHERE d <= (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders) GROUP BY person)
SELECT 'all_period' AS window_type, (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders) AS snapshot_date, count(*) AS user_cnt,
       count(*) FILTER (WHERE n >= 2) AS repurchase_user_cnt,
       round(100 * (count(*) FILTER (WHERE n >= 2))::DECIMAL(38,10) / count(*), 4)::DOUBLE AS repurchase_pct
FROM per
