-- with: order_item_fact
SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS year_month,
       sum(f.freight_value) AS freight_amt, sum(f.item_price + f.freight_value) AS gmv,
       100 * sum(f.freight_value)::DOUBLE / nullif(sum(f.item_price + f.freight_value), 0)::DOUBLE AS freight_pct
FROM order_item_fact f JOIN shop_orders o ON o.order_id = f.order_id JOIN customers c ON c.customer_id = o.customer_id
WHERE f.order_status = 'delivered' GROUP BY 1, 2
