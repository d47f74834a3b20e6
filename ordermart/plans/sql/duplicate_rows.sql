SELECT r.* FROM order_reviews r WHERE r.review_id = (
  SELECT review_id FROM order_reviews GROUP BY review_id HAVING count(*) > 1 ORDER BY count(*) DESC, review_id LIMIT 1)
