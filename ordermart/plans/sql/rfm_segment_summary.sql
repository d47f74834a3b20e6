-- with: seller_scd2, order_item_fact, delivery_fact, user_summary, rfm_segments
SELECT rfm_segment, count(*) AS user_cnt,
       round(100 * count(*)::DECIMAL(38,10) / (SELECT count(*) FROM rfm_segments), 2)::DOUBLE AS user_pct,
       sum(monetary) AS gmv
FROM rfm_segments GROUP BY rfm_segment
