WITH keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_id) AS INTEGER) AS seller_key, seller_id, seller_city, seller_state
  FROM sellers
), cal AS (
  SELECT date_trunc('month', min(order_purchase_timestamp))::DATE AS s FROM shop_orders
), ch AS (
  SELECT DISTINCT c.seller_id, c.seller_city, c.seller_state, c.effective_date
  FROM seller_changes c WHERE c.seller_id IN (SELECT seller_id FROM sellers)
), per_day AS (
  SELECT seller_id, effective_date, seller_city, seller_state FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id, effective_date
                                 ORDER BY seller_city DESC, seller_state DESC) AS rn FROM ch) WHERE rn = 1
), seq AS (
  SELECT seller_key, seller_id, seller_city, seller_state, cal.s AS start_date, 0 AS is_change FROM keyed, cal
  UNION ALL
  SELECT NULL, seller_id, seller_city, seller_state, effective_date, 1 FROM per_day
), marked AS (
  SELECT *, lag(seller_city) OVER w AS pc, lag(seller_state) OVER w AS ps
  FROM seq WINDOW w AS (PARTITION BY seller_id ORDER BY is_change, start_date)
), kept AS (
  SELECT * FROM marked WHERE is_change = 0 OR pc IS DISTINCT FROM seller_city OR ps IS DISTINCT FROM seller_state
), versions AS (
  SELECT *, lead(start_date) OVER (PARTITION BY seller_id ORDER BY is_change, start_date) AS end_date FROM kept
)
SELECT CAST(coalesce(seller_key, (SELECT count(*) FROM sellers)
         + row_number() OVER (PARTITION BY is_change ORDER BY start_date, seller_id)) AS INTEGER) AS seller_key,
       seller_id, seller_city, seller_state, start_date AS effective_start_date, end_date AS effective_end_date,
       end_date IS NULL AS is_current
FROM versions
