-- with: delivery_fact, payment_fact, review_fact
SELECT * FROM (
  SELECT 'late' AS flag, count(*) FILTER (WHERE is_on_time = 0) AS row_cnt FROM delivery_fact
  UNION ALL SELECT 'on_time', count(*) FILTER (WHERE is_on_time = 1) FROM delivery_fact
  UNION ALL SELECT 'unknown_on_time', count(*) FILTER (WHERE is_on_time IS NULL) FROM delivery_fact
  UNION ALL SELECT 'delivered_without_timestamp', count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL) FROM delivery_fact
  UNION ALL SELECT 'canceled_with_delivery', count(*) FILTER (WHERE order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL) FROM delivery_fact
  UNION ALL SELECT 'payment_missing', count(*) FILTER (WHERE is_payment_missing = 1) FROM delivery_fact
  UNION ALL SELECT 'undefined_payment', count(*) FILTER (WHERE is_not_defined_payment = 1) FROM payment_fact
  UNION ALL SELECT 'reused_review_rows', count(*) FILTER (WHERE is_review_id_reused = 1) FROM review_fact
  UNION ALL SELECT 'surplus_review_rows', count(*) - count(DISTINCT review_id) FROM review_fact
)
