-- 2023 rows with lags and trailing means over 2022-2023 rows only.
WITH {panel_ctes},
r AS (SELECT * FROM facts WHERE year(invoice_date) IN (2022, 2023)),
w AS (
  SELECT store_id, invoice_date, oc_count, lag(oc_count, 1) OVER s AS oc_lag1, lag(oc_count, 7) OVER s AS oc_lag7,
    lag(oc_count, 28) OVER s AS oc_lag28,
    CASE WHEN count(oc_count) OVER w7 >= 3 THEN avg(oc_count) OVER w7 END AS oc_roll7,
    CASE WHEN count(oc_count) OVER w28 >= 14 THEN avg(oc_count) OVER w28 END AS oc_roll28
  FROM r
  WINDOW s AS (PARTITION BY store_id ORDER BY invoice_date),
         w7 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w28 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM w WHERE year(invoice_date) = 2023
