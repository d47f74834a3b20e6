-- with: seller_scd2
WITH items AS (SELECT DISTINCT * FROM order_items),
j AS (
  SELECT i.*, o.order_status, o.order_purchase_timestamp::DATE AS pd, c.customer_unique_id, c.customer_zip_code_prefix
  FROM items i JOIN shop_orders o ON o.order_id = i.order_id JOIN customers c ON c.customer_id = o.customer_id
)
SELECT j.order_id, j.order_item_id, CAST(strftime(j.pd, '%Y%m%d') AS INTEGER) AS date_key,
       j.customer_unique_id AS customer_key, j.product_id AS product_key, s.seller_key,
       CAST(j.customer_zip_code_prefix AS INTEGER) AS geo_key, j.price AS item_price, j.freight_value,
       1 AS quantity, j.order_status,
       CASE WHEN j.order_status IS NOT NULL AND j.order_status NOT IN ('canceled', 'unavailable') THEN 1 ELSE 0 END AS is_valid_order
FROM j JOIN seller_scd2 s ON s.seller_id = j.seller_id AND s.effective_start_date <= j.pd
 AND (s.effective_end_date IS NULL OR j.pd < s.effective_end_date)
