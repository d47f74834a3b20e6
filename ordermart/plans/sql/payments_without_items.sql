SELECT count(DISTINCT p.order_id) AS order_cnt, count(*) AS payment_cnt, coalesce(sum(p.payment_value), 0) AS amount
FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
