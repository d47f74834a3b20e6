WITH r AS (SELECT DISTINCT * FROM order_reviews),
reused AS (SELECT review_id FROM order_reviews GROUP BY review_id HAVING count(DISTINCT order_id) > 1)
SELECT r.review_id, r.order_id, CAST(strftime(r.review_creation_date::DATE, '%Y%m%d') AS INTEGER) AS date_key,
       c.customer_unique_id AS customer_key, r.review_score,
       CASE WHEN regexp_matches(coalesce(r.review_comment_message, ''),
            '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 1 ELSE 0 END AS has_comment,
       CASE WHEN r.review_id IN (SELECT review_id FROM reused) THEN 1 ELSE 0 END AS is_review_id_reused
FROM r JOIN shop_orders o ON o.order_id = r.order_id JOIN customers c ON c.customer_id = o.customer_id
