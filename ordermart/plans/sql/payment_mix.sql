SELECT payment_type, count(*) AS payment_cnt, avg(payment_installments) AS avg_installments, sum(payment_value) AS total_value
FROM order_payments GROUP BY payment_type
