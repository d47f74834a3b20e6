-- with: order_amounts
SELECT count(*) AS matched_orders, count(*) FILTER (WHERE abs(gap) > 0.01) AS mismatched_orders,
       round(100 * (count(*) FILTER (WHERE abs(gap) > 0.01))::DECIMAL(38,10) / count(*), 4)::DOUBLE AS mismatch_pct,
       avg(abs(gap))::DOUBLE AS mean_abs_gap
FROM order_amounts
