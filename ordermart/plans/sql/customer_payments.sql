-- with: payment_fact, delivery_fact
SELECT d.customer_key AS customer_unique_id, count(DISTINCT d.order_id) AS paid_order_cnt, sum(p.payment_value) AS total_paid
FROM delivery_fact d JOIN payment_fact p ON p.order_id = d.order_id GROUP BY d.customer_key
