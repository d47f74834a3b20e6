-- with: payment_fact
SELECT date_key, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS full_date,
       count(DISTINCT order_id) AS paid_order_cnt, count(*) AS payment_cnt,
       coalesce(sum(payment_value), 0) AS payment_flow,
       coalesce(sum(payment_value) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')), 0) AS platform_income,
       coalesce(sum(payment_value) FILTER (WHERE order_status IN ('canceled', 'unavailable')), 0) AS invalid_payment
FROM payment_fact GROUP BY date_key
