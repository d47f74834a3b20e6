-- with: seller_scd2, order_item_fact, delivery_fact
WITH so AS (
  SELECT DISTINCT s.seller_id, i.order_id
  FROM order_item_fact i JOIN seller_scd2 s ON s.seller_key = i.seller_key WHERE i.order_status = 'delivered'
)
SELECT so.seller_id, strftime(d.order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS order_cnt,
       count(*) FILTER (WHERE d.is_on_time = 0) AS late_cnt,
       CASE WHEN count(d.is_on_time) = 0 THEN NULL
            ELSE round(100 * (count(*) FILTER (WHERE d.is_on_time = 0))::DECIMAL(38,10) / count(d.is_on_time), 2)::DOUBLE END AS late_pct,
       avg(d.days_actual_vs_estimated) FILTER (WHERE d.is_on_time = 0) AS avg_delay_days
FROM so JOIN delivery_fact d ON d.order_id = so.order_id GROUP BY 1, 2
