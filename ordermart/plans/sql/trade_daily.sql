-- with: seller_scd2, order_item_fact
SELECT date_key, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date,
       count(DISTINCT order_id) AS order_cnt,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered') AS delivered_order_cnt,
       count(*) AS item_cnt,
       coalesce(sum(item_price + freight_value) FILTER (WHERE order_status = 'delivered'), 0) AS gmv,
       coalesce(sum(item_price) FILTER (WHERE order_status = 'delivered'), 0) AS item_amt,
       coalesce(sum(freight_value) FILTER (WHERE order_status = 'delivered'), 0) AS freight_amt
FROM order_item_fact GROUP BY date_key
