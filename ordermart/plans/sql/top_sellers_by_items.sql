SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, seller_id) AS INTEGER) AS rank, seller_id, count(*) AS item_rows
FROM order_items GROUP BY seller_id ORDER BY rank LIMIT 10
