SELECT (SELECT count(*) FROM order_items) AS rows_before,
       (SELECT count(*) FROM order_items i JOIN order_reviews r ON r.order_id = i.order_id) AS rows_after,
       (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = i.order_id)) AS lost_rows,
       (SELECT count(*) FROM order_items i JOIN order_reviews r ON r.order_id = i.order_id)
         - ((SELECT count(*) FROM order_items) - (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = i.order_id))) AS multiplied_rows
