-- with: review_fact, delivery_fact
SELECT CASE WHEN n < 0 THEN 'early' WHEN n = 0 THEN 'on_time' WHEN n <= 3 THEN 'late_1_3'
            WHEN n <= 7 THEN 'late_4_7' ELSE 'late_over_7' END AS delay_bucket,
       count(*) AS review_cnt, avg(review_score) AS avg_score,
       100::DOUBLE * count(*) FILTER (WHERE review_score <= 2) / count(*) AS low_score_pct
FROM (
  SELECT r.review_score, ceil(d.days_actual_vs_estimated) AS n
  FROM review_fact r JOIN delivery_fact d ON d.order_id = r.order_id WHERE d.days_actual_vs_estimated IS NOT NULL
) GROUP BY 1
