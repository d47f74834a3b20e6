SELECT * FROM (
  SELECT 'order_items.order_id->shop_orders' AS relation, count(*) AS orphan_rows FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL SELECT 'order_items.product_id->products', count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
  UNION ALL SELECT 'order_items.seller_id->sellers', count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
  UNION ALL SELECT 'order_payments.order_id->shop_orders', count(*) FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
  UNION ALL SELECT 'order_reviews.order_id->shop_orders', count(*) FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
  UNION ALL SELECT 'shop_orders.customer_id->customers', count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'products.product_category_name->category_translation', count(*) FROM products p
    WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
)
