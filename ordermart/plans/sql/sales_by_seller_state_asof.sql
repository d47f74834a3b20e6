-- with: seller_scd2, order_item_fact
SELECT strftime(strptime(CAST(i.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month, s.seller_state,
       sum(i.item_price + i.freight_value) AS gmv, count(*) AS item_cnt, count(DISTINCT i.order_id) AS order_cnt
FROM order_item_fact i JOIN seller_scd2 s ON s.seller_key = i.seller_key
WHERE i.order_status = 'delivered' GROUP BY 1, 2
