-- Simple weather flags, demand memory and weather carry-over of every store-day with weather.
WITH {panel_ctes},
days AS (
  SELECT f.store_id, f.invoice_date, f.invoice_count, w.tavg, w.tmin, w.tmax, w.prcp, w.snow
  FROM facts f JOIN weather w ON f.store_id = w.store_id AND f.invoice_date = w.invoice_date
)
SELECT store_id, invoice_date, invoice_count,
  CASE WHEN prcp > 0 THEN 1 ELSE 0 END AS is_rain, CASE WHEN snow > 0 THEN 1 ELSE 0 END AS is_snow,
  CASE WHEN tmin <= 0 THEN 1 ELSE 0 END AS is_freezing, CASE WHEN prcp >= 10 THEN 1 ELSE 0 END AS heavy_rain,
  CASE WHEN snow >= 5 THEN 1 ELSE 0 END AS heavy_snow,
  CASE WHEN tmin <= -5 OR snow >= 5 OR prcp >= 15 THEN 1 ELSE 0 END AS severe_weather, tmax - tmin AS temp_range,
  lag(invoice_count, 1) OVER s AS inv_lag_1, lag(invoice_count, 7) OVER s AS inv_lag_7,
  lag(invoice_count, 14) OVER s AS inv_lag_14,
  CASE WHEN count(invoice_count) OVER r7 >= 3 THEN avg(invoice_count) OVER r7 END AS inv_roll7_mean,
  CASE WHEN count(invoice_count) OVER r14 >= 5 THEN avg(invoice_count) OVER r14 END AS inv_roll14_mean,
  CASE WHEN count(invoice_count) OVER r28 >= 10 THEN avg(invoice_count) OVER r28 END AS inv_roll28_mean,
  lag(prcp, 1) OVER s AS prcp_lag_1, lag(snow, 1) OVER s AS snow_lag_1, lag(tavg, 1) OVER s AS tavg_lag_1,
  CASE WHEN count(prcp) OVER r7 >= 3 THEN avg(prcp) OVER r7 END AS prcp_roll7_mean,
  CASE WHEN count(snow) OVER r7 >= 3 THEN avg(snow) OVER r7 END AS snow_roll7_mean,
  CASE WHEN count(tavg) OVER r7 >= 3 THEN avg(tavg) OVER r7 END AS tavg_roll7_mean
FROM days
WINDOW s AS (PARTITION BY store_id ORDER BY invoice_date),
  r7 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
  r14 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
  r28 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
