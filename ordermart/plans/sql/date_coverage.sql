SELECT min(order_purchase_timestamp)::DATE AS first_date, max(order_purchase_timestamp)::DATE AS last_date,
       count(DISTINCT order_purchase_timestamp::DATE) AS active_days
FROM shop_orders
