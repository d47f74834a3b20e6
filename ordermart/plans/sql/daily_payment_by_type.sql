-- with: payment_fact
SELECT date_key, payment_type, count(*) AS payment_cnt, count(DISTINCT order_id) AS paid_order_cnt,
       sum(payment_value) AS payment_value, avg(payment_installments) AS avg_installments
FROM payment_fact GROUP BY date_key, payment_type
