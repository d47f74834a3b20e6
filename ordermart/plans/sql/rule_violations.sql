SELECT * FROM (
  SELECT 'negative_price' AS rule, count(*) FILTER (WHERE price < 0) AS row_cnt FROM order_items
  UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE price = 0) FROM order_items
  UNION ALL SELECT 'negative_freight', count(*) FILTER (WHERE freight_value < 0) FROM order_items
  UNION ALL SELECT 'delivered_before_purchase', count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM shop_orders
  UNION ALL SELECT 'delivered_after_estimate', count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) FROM shop_orders
)
