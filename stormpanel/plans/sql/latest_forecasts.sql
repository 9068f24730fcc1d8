-- Newest parsed forecast per store and day: latest fetch time, ties to the larger fetch id.
WITH {payload_ctes}
SELECT store_id, forecast_date, fetch_id, fetched_at, tavg, tmin, tmax, prcp, snow, wspd FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id, forecast_date ORDER BY fetched_at DESC, fetch_id DESC) AS k
  FROM payload_rows WHERE forecast_date IS NOT NULL)
WHERE k = 1
