-- with: seller_scd2, order_item_fact, trade_daily
SELECT strftime(full_date, '%Y-%m') AS year_month, sum(order_cnt) AS order_cnt, sum(delivered_order_cnt) AS delivered_order_cnt,
       sum(item_cnt) AS item_cnt, sum(gmv) AS gmv,
       CASE WHEN sum(delivered_order_cnt) = 0 THEN NULL ELSE (floor((2 * CAST(sum(gmv) * 100 AS HUGEINT) + sum(delivered_order_cnt)) / (2 * sum(delivered_order_cnt))) / 100.0)::DOUBLE END AS aov
FROM trade_daily GROUP BY 1
