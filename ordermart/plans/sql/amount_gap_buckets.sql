-- with: order_amounts
SELECT CAST(CASE WHEN abs(gap) <= 0.01 THEN 0
                 WHEN abs(gap) < item_total * 0.05 THEN 1
                 WHEN abs(gap) < item_total * 0.20 THEN 2 ELSE 3 END AS INTEGER) AS bucket,
       count(*) AS order_cnt, avg(max_inst) AS avg_max_installments
FROM order_amounts GROUP BY 1
