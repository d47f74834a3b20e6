-- with: seller_scd2, order_item_fact, product_dimension
WITH c AS (
  SELECT d.product_category_name_english AS category_en, sum(i.item_price + i.freight_value) AS gmv,
         count(*) AS item_cnt, count(DISTINCT i.order_id) AS order_cnt
  FROM order_item_fact i JOIN product_dimension d ON d.product_id = i.product_key
  WHERE i.order_status = 'delivered' AND d.product_category_name_english NOT IN ('uncategorized', 'unknown')
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY gmv DESC, category_en) AS INTEGER) AS rank, category_en, gmv, item_cnt, order_cnt
FROM c ORDER BY rank LIMIT 10
