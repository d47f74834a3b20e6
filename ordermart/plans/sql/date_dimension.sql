WITH b AS (
  SELECT date_trunc('month', min(order_purchase_timestamp))::DATE AS s,
         make_date(year(max(order_purchase_timestamp)), 12, 31) AS e
  FROM shop_orders
), d AS (
  SELECT unnest(generate_series(b.s::TIMESTAMP, b.e::TIMESTAMP, INTERVAL 1 DAY))::DATE AS full_date FROM b
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       year(full_date)::INTEGER AS year, quarter(full_date)::INTEGER AS quarter, month(full_date)::INTEGER AS month,
       strftime(full_date, '%Y-%m') AS year_month, day(full_date)::INTEGER AS day,
       weekofyear(full_date)::INTEGER AS week_of_year, isodow(full_date)::INTEGER AS day_of_week,
       dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend
FROM d
