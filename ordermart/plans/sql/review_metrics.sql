-- with: review_fact
SELECT review_score, count(*) AS review_cnt, 100.0 * count(*) / (SELECT count(*) FROM review_fact) AS review_pct,
       100.0 * (SELECT sum(has_comment) FROM review_fact) / (SELECT count(*) FROM review_fact) AS comment_pct
FROM review_fact GROUP BY review_score
