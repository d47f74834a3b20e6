-- with: delivery_fact
SELECT count(*) FILTER (WHERE is_on_time = 1) AS on_time_cnt, count(*) FILTER (WHERE is_on_time = 0) AS late_cnt,
       count(*) FILTER (WHERE is_on_time IS NULL) AS unknown_cnt,
       CASE WHEN count(is_on_time) = 0 THEN NULL
            ELSE round(100 * (count(*) FILTER (WHERE is_on_time = 1))::DECIMAL(38,10) / count(is_on_time), 2)::DOUBLE END AS on_time_pct
FROM delivery_fact
