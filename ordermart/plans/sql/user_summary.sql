-- with: seller_scd2, order_item_fact, delivery_fact
WITH anchor AS (SELECT max(order_purchase_timestamp)::DATE + 1 AS a FROM shop_orders),
o AS (
  SELECT customer_key, count(*) AS order_cnt, min(order_purchase_timestamp)::DATE AS first_order_date,
         max(order_purchase_timestamp)::DATE AS last_order_date
  FROM delivery_fact GROUP BY customer_key
),
m AS (SELECT customer_key, sum(item_price + freight_value) AS spend FROM order_item_fact
      WHERE order_status = 'delivered' GROUP BY customer_key)
SELECT o.customer_key AS customer_unique_id, o.order_cnt, o.first_order_date, o.last_order_date,
       CAST(date_diff('day', o.last_order_date, anchor.a) AS BIGINT) AS recency_days,
       coalesce(m.spend, 0) AS monetary, CASE WHEN o.order_cnt >= 2 THEN 1 ELSE 0 END AS is_repurchase
FROM o CROSS JOIN anchor LEFT JOIN m ON m.customer_key = o.customer_key
