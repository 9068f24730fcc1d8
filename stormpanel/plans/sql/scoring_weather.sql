-- Weather of 2023 fact days from the nearest station, gaps filled, with a severity that heat doesn't raise.
WITH s AS (
  SELECT DISTINCT ON (store_id) store_id, store_latitude AS la, store_longitude AS lo FROM store_master
  WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL
),
d AS (
  SELECT s.store_id, t.station_id,
    asin(least(1.0, sqrt(pow(sin(radians(t.latitude - s.la) / 2), 2)
      + cos(radians(s.la)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - s.lo) / 2), 2)))) AS far
  FROM s CROSS JOIN stations t
),
n AS (SELECT store_id, arg_min(station_id, (far, station_id)) AS station_id FROM d GROUP BY store_id),
o AS (SELECT DISTINCT station_id, obs_date, tavg, tmin, tmax, prcp, snow, wspd FROM station_daily),
days AS (SELECT DISTINCT store_id, invoice_date FROM store_daily WHERE year(invoice_date) = 2023),
filled AS (
  SELECT days.store_id, days.invoice_date,
    coalesce(CASE WHEN NOT isnan(tavg) THEN tavg END, 15) AS tavg, CASE WHEN NOT isnan(tmin) THEN tmin END AS tmin,
    CASE WHEN NOT isnan(tmax) THEN tmax END AS tmax, coalesce(CASE WHEN NOT isnan(prcp) THEN prcp END, 0) AS prcp,
    coalesce(CASE WHEN NOT isnan(snow) THEN snow END, 0) AS snow, coalesce(CASE WHEN NOT isnan(wspd) THEN wspd END, 10) AS wspd
  FROM days LEFT JOIN n ON days.store_id = n.store_id
  LEFT JOIN o ON n.station_id = o.station_id AND days.invoice_date = o.obs_date
),
graded AS (
  SELECT *, CASE WHEN prcp > 10 THEN 1 ELSE 0 END AS rain, CASE WHEN snow > 150 AND tavg <= 2 THEN 1 ELSE 0 END AS heavy_snow
  FROM filled
)
SELECT store_id, invoice_date, tavg, coalesce(tmin, tavg - 5) AS tmin, coalesce(tmax, tavg + 5) AS tmax, prcp, snow, wspd,
  CAST(least(4, CASE WHEN tavg <= 0 THEN 2 WHEN tavg <= 7 THEN 1 ELSE 0 END
    + CASE WHEN heavy_snow = 1 THEN 2 WHEN snow > 0 AND tavg <= 2 THEN 1 ELSE 0 END
    + rain + CASE WHEN wspd > 30 THEN 1 ELSE 0 END) AS INTEGER) AS severity,
  lead(rain, 1, 0) OVER w AS next_heavy_rain, lead(heavy_snow, 1, 0) OVER w AS next_heavy_snow
FROM graded WINDOW w AS (PARTITION BY store_id ORDER BY invoice_date)
