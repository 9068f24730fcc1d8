-- Mean daily demand by weekday, store, year, temperature range and rain.
WITH {panel_ctes},
tagged AS (
  SELECT 'dow' AS dimension, CAST(isodow(invoice_date) - 1 AS VARCHAR) AS value, invoice_count, oc_count FROM panel
  UNION ALL SELECT 'store', CAST(store_id AS VARCHAR), invoice_count, oc_count FROM panel
  UNION ALL SELECT 'year', CAST(year(invoice_date) AS VARCHAR), invoice_count, oc_count FROM panel
  UNION ALL SELECT 'temp_bin', CASE
      WHEN tavg > -30 AND tavg <= 0 THEN '(-30, 0]' WHEN tavg > 0 AND tavg <= 10 THEN '(0, 10]'
      WHEN tavg > 10 AND tavg <= 20 THEN '(10, 20]' WHEN tavg > 20 AND tavg <= 30 THEN '(20, 30]'
      WHEN tavg > 30 AND tavg <= 50 THEN '(30, 50]' END, invoice_count, oc_count FROM panel
  UNION ALL SELECT 'rain', CASE WHEN prcp > 0 THEN '1' ELSE '0' END, invoice_count, oc_count FROM panel
)
SELECT dimension, value, count(*) AS n, avg(invoice_count) AS mean_invoices, avg(oc_count) AS mean_oc
FROM tagged WHERE value IS NOT NULL GROUP BY ALL
