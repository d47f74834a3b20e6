-- with: payment_fact
WITH p AS (
  SELECT payment_type, CASE WHEN date_key IS NULL THEN NULL
                            ELSE strftime(strptime(CAST(date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') END AS year_month,
         payment_installments, payment_value
  FROM payment_fact
)
SELECT payment_type, year_month, payment_installments, count(*) AS payment_cnt, sum(payment_value) AS payment_value,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY payment_type, year_month) AS share_pct
FROM p GROUP BY payment_type, year_month, payment_installments
