SELECT count(DISTINCT order_id) AS order_cnt FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = i.order_id)
