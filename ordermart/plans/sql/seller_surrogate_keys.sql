SELECT CAST(row_number() OVER (ORDER BY seller_id) AS INTEGER) AS seller_key, seller_id, seller_city, seller_state
FROM sellers
