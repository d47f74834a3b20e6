WITH j AS (
  SELECT c.*, o.order_purchase_timestamp,
         row_number() OVER (PARTITION BY c.customer_unique_id
                            ORDER BY o.order_purchase_timestamp DESC, c.customer_id DESC) AS rn
  FROM customers c JOIN shop_orders o ON o.customer_id = c.customer_id
)
SELECT customer_unique_id, CAST(customer_zip_code_prefix AS INTEGER) AS customer_zip_code_prefix,
       customer_city, customer_state
FROM j WHERE rn = 1
