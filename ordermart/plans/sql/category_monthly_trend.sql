-- with: seller_scd2, order_item_fact, product_dimension
WITH m AS (
  SELECT d.product_category_name_english AS category_en,
         strftime(strptime(CAST(i.date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS year_month,
         sum(i.item_price + i.freight_value) AS gmv, count(*) AS item_cnt, count(DISTINCT i.order_id) AS order_cnt
  FROM order_item_fact i JOIN product_dimension d ON d.product_id = i.product_key
  WHERE i.order_status = 'delivered' GROUP BY 1, 2
)
SELECT *, gmv - lag(gmv) OVER (PARTITION BY category_en ORDER BY year_month) AS gmv_change FROM m
