-- with: seller_scd2, order_item_fact, delivery_fact
SELECT coalesce(sum(i.item_price + i.freight_value), 0) AS gmv, count(DISTINCT i.order_id) AS order_cnt
FROM order_item_fact i JOIN delivery_fact d ON d.order_id = i.order_id WHERE d.order_status = 'delivered'
