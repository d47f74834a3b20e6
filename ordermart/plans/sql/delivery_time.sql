-- with: delivery_fact
SELECT count(*) AS order_cnt, avg(days_purchase_to_delivered) AS avg_days, median(days_purchase_to_delivered) AS median_days
FROM delivery_fact WHERE order_status = 'delivered' AND days_purchase_to_delivered IS NOT NULL
