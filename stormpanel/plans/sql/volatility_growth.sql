-- Per store and weekday with 2021 rows: 2021 sample std and the unclipped 2021 / 2019 growth ratio.
WITH {panel_ctes},
v AS (
  SELECT store_id, isodow(invoice_date) - 1 AS dow, stddev_samp(oc_count) AS volatility
  FROM facts WHERE year(invoice_date) = 2021 AND oc_count IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT store_id, avg(CASE WHEN year(invoice_date) = 2021 THEN oc_count END) AS y1,
         avg(CASE WHEN year(invoice_date) = 2019 THEN oc_count END) AS y0
  FROM facts GROUP BY store_id
)
SELECT v.store_id, CAST(dow AS INTEGER) AS dow, volatility, CASE WHEN y0 = 0 THEN NULL ELSE y1 / y0 END AS growth_raw
FROM v LEFT JOIN g ON v.store_id = g.store_id
