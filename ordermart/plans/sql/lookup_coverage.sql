SELECT (SELECT count(DISTINCT product_category_name) FROM products) AS distinct_categories,
       (SELECT count(DISTINCT p.product_category_name) FROM products p JOIN category_translation t
          ON t.product_category_name = p.product_category_name) AS translated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NULL) AS rows_without_category
