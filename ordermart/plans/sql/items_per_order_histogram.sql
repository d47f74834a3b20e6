SELECT items, count(*) AS order_cnt FROM (SELECT order_id, count(*) AS items FROM order_items GROUP BY order_id) GROUP BY items
