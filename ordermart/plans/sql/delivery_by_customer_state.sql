-- with: delivery_fact
SELECT c.customer_state, count(*) AS order_cnt, count(*) FILTER (WHERE d.is_on_time = 1) AS on_time_cnt,
       count(*) FILTER (WHERE d.is_on_time = 0) AS late_cnt,
       CASE WHEN count(d.is_on_time) = 0 THEN NULL
            ELSE round(100 * (count(*) FILTER (WHERE d.is_on_time = 1))::DECIMAL(38,10) / count(d.is_on_time), 2)::DOUBLE END AS on_time_pct,
       avg(d.days_purchase_to_delivered) FILTER (WHERE d.order_status = 'delivered') AS avg_delivery_days
FROM delivery_fact d JOIN shop_orders o ON o.order_id = d.order_id JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_state
