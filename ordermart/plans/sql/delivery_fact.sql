SELECT o.order_id, c.customer_unique_id AS customer_key, o.order_status,
       CAST(strftime(o.order_purchase_timestamp::DATE, '%Y%m%d') AS INTEGER) AS purchase_date_key,
       CAST(strftime(o.order_delivered_carrier_date::DATE, '%Y%m%d') AS INTEGER) AS carrier_date_key,
       CAST(strftime(o.order_delivered_customer_date::DATE, '%Y%m%d') AS INTEGER) AS delivered_date_key,
       o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date AS order_estimated_delivery_ts,
       o.order_estimated_delivery_date::DATE AS order_estimated_delivery_date,
       (epoch(o.order_approved_at) - epoch(o.order_purchase_timestamp)) / 86400.0 AS days_purchase_to_approve,
       (epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at)) / 86400.0 AS days_approve_to_carrier,
       (epoch(o.order_delivered_customer_date) - epoch(o.order_delivered_carrier_date)) / 86400.0 AS days_carrier_to_delivered,
       (epoch(o.order_delivered_customer_date) - epoch(o.order_purchase_timestamp)) / 86400.0 AS days_purchase_to_delivered,
       (epoch(o.order_delivered_customer_date) - epoch(o.order_estimated_delivery_date)) / 86400.0 AS days_actual_vs_estimated,
       CASE WHEN o.order_delivered_customer_date IS NULL OR o.order_estimated_delivery_date IS NULL THEN NULL
            WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 1 ELSE 0 END AS is_on_time,
       CASE WHEN o.order_id IN (SELECT order_id FROM order_payments) THEN 0 ELSE 1 END AS is_payment_missing,
       CASE WHEN o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable') THEN 1 ELSE 0 END AS is_valid_order
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
