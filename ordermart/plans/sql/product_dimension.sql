SELECT p.product_id, p.product_category_name,
       CASE WHEN p.product_category_name IS NULL
              OR regexp_full_match(p.product_category_name, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
            THEN 'uncategorized'
            ELSE coalesce(t.product_category_name_english, 'unknown') END AS product_category_name_english,
       p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm, p.product_photos_qty
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
