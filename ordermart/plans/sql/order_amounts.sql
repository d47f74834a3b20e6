WITH i AS (SELECT order_id, sum(price + freight_value) AS item_total FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid_total, count(*) AS payment_cnt,
             string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS payment_types,
             max(payment_installments) AS max_inst
      FROM order_payments GROUP BY order_id)
SELECT i.order_id, i.item_total, p.paid_total, p.paid_total - i.item_total AS gap, p.payment_cnt, p.payment_types, p.max_inst
FROM i JOIN p ON p.order_id = i.order_id
