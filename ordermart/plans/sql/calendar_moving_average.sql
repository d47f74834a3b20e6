-- with: seller_scd2, order_item_fact, trade_daily
SELECT a.date_key, a.full_date, a.gmv,
       (SELECT avg(b.gmv::DOUBLE) FROM trade_daily b WHERE b.full_date BETWEEN a.full_date - 6 AND a.full_date) AS gmv_ma7d
FROM trade_daily a
