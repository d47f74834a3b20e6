SELECT review_score, count(*) AS review_cnt, 100.0 * count(*) / (SELECT count(*) FROM order_reviews) AS pct
FROM order_reviews GROUP BY review_score
