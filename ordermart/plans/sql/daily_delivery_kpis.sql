-- with: delivery_fact
SELECT purchase_date_key, count(*) AS order_cnt, count(*) FILTER (WHERE is_on_time = 1) AS on_time_cnt,
       count(*) FILTER (WHERE is_on_time = 0) AS late_cnt,
       CASE WHEN count(is_on_time) = 0 THEN NULL
            ELSE round(100 * (count(*) FILTER (WHERE is_on_time = 1))::DECIMAL(38,10) / count(is_on_time), 2)::DOUBLE END AS on_time_pct,
       avg(days_purchase_to_delivered) FILTER (WHERE order_status = 'delivered') AS avg_delivery_days
FROM delivery_fact GROUP BY purchase_date_key
