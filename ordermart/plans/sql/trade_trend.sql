-- with: seller_scd2, order_item_fact, trade_daily
SELECT date_key, full_date, order_cnt, delivered_order_cnt, gmv,
       CASE WHEN delivered_order_cnt = 0 THEN NULL ELSE (floor((2 * CAST(gmv * 100 AS HUGEINT) + delivered_order_cnt) / (2 * delivered_order_cnt)) / 100.0)::DOUBLE END AS aov,
       round((avg(gmv) OVER w)::DECIMAL(38,10), 2)::DOUBLE AS gmv_ma7,
       round((avg(order_cnt::DECIMAL(38,10)) OVER w), 2)::DOUBLE AS order_cnt_ma7
FROM trade_daily WINDOW w AS (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
