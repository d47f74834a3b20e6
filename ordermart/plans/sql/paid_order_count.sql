-- with: payment_fact, delivery_fact
SELECT count(DISTINCT d.order_id) AS paid_order_cnt FROM delivery_fact d JOIN payment_fact p ON p.order_id = d.order_id
