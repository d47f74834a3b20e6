-- with: order_amounts
SELECT order_id, item_total, paid_total, gap, payment_cnt, payment_types
FROM order_amounts ORDER BY abs(gap) DESC, order_id LIMIT 15
