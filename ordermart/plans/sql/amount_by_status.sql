-- with: seller_scd2, order_item_fact
SELECT sum(item_price + freight_value) FILTER (WHERE order_status = 'delivered') AS delivered_amt,
       sum(item_price + freight_value) FILTER (WHERE order_status = 'canceled') AS canceled_amt,
       sum(item_price + freight_value) FILTER (WHERE order_status IN ('shipped', 'invoiced', 'processing', 'created', 'approved')) AS in_progress_amt
FROM order_item_fact
