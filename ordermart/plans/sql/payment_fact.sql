SELECT p.order_id, p.payment_sequential,
       CAST(strftime(o.order_approved_at::DATE, '%Y%m%d') AS INTEGER) AS date_key,
       c.customer_unique_id AS customer_key, p.payment_type, p.payment_installments, p.payment_value,
       o.order_status, CASE WHEN p.payment_type = 'not_defined' THEN 1 ELSE 0 END AS is_not_defined_payment
FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id JOIN customers c ON c.customer_id = o.customer_id
