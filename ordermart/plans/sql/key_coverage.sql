WITH l AS (SELECT DISTINCT order_id FROM order_items), r AS (SELECT DISTINCT order_id FROM order_payments)
SELECT (SELECT count(*) FROM l) AS left_keys, (SELECT count(*) FROM r) AS right_keys,
       (SELECT count(*) FROM l JOIN r USING (order_id)) AS shared_keys,
       round(100 * (SELECT count(*) FROM l JOIN r USING (order_id))::DECIMAL(38,10) / (SELECT count(*) FROM l), 4)::DOUBLE AS left_covered_pct
