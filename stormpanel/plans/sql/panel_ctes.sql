-- Shared CTEs: the deduplicated, imputed and flagged daily panel, the US
-- federal holiday calendar, abnormal-day flags, storm lags and clean days.
facts AS (
  SELECT store_id, invoice_date, invoice_count, oc_count, fleet_oc_count, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, invoice_date
                                 ORDER BY loaded_at DESC, invoice_count DESC NULLS LAST,
                                          oc_count DESC NULLS LAST, fleet_oc_count DESC NULLS LAST) AS rn
    FROM store_daily) WHERE rn = 1
),
weather_rows AS (
  SELECT coalesce(store_id, TRY_CAST(NULLIF(regexp_extract(source_file, 'store_(?:id=)?([0-9]+)', 1), '') AS BIGINT)) AS store_id,
         CAST(time AS DATE) AS weather_date,
         CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS tavg,
         CASE WHEN isnan(tmin) THEN NULL ELSE tmin END AS tmin,
         CASE WHEN isnan(tmax) THEN NULL ELSE tmax END AS tmax,
         CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS prcp,
         CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow,
         CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wspd,
         fetched_at, source_file
  FROM store_weather
),
weather AS (
  SELECT store_id, weather_date AS invoice_date, tavg, tmin, tmax, prcp, snow, wspd FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, weather_date
                                 ORDER BY fetched_at DESC, source_file DESC, tavg DESC NULLS LAST, tmin DESC NULLS LAST,
                                          tmax DESC NULLS LAST, prcp DESC NULLS LAST, snow DESC NULLS LAST,
                                          wspd DESC NULLS LAST) AS rn
    FROM weather_rows WHERE store_id IS NOT NULL AND weather_date IS NOT NULL) WHERE rn = 1
),
joined AS (
  SELECT f.store_id, f.invoice_date, f.invoice_count, f.oc_count, f.fleet_oc_count,
         s.store_city, s.store_state, s.bay_count, s.time_zone_code, s.closed_day_description,
         s.region_id, s.market_id, s.area_id,
         w.tavg, w.tmin, w.tmax, w.prcp, w.snow, w.wspd
  FROM facts f LEFT JOIN store_master s ON f.store_id = s.store_id
  LEFT JOIN weather w ON f.store_id = w.store_id AND f.invoice_date = w.invoice_date
),
imputed AS (
  SELECT * REPLACE (
    coalesce(tavg, median(tavg) OVER (PARTITION BY store_id, month(invoice_date))) AS tavg,
    coalesce(tmin, median(tmin) OVER (PARTITION BY store_id, month(invoice_date))) AS tmin,
    coalesce(tmax, median(tmax) OVER (PARTITION BY store_id, month(invoice_date))) AS tmax,
    coalesce(prcp, median(prcp) OVER (PARTITION BY store_id, month(invoice_date)), 0) AS prcp,
    coalesce(snow, median(snow) OVER (PARTITION BY store_id, month(invoice_date)), 0) AS snow,
    coalesce(wspd, median(wspd) OVER (PARTITION BY store_id, month(invoice_date)), 0) AS wspd)
  FROM joined
),
flags AS (
  SELECT *,
    CASE WHEN tavg <= 0 THEN 1 ELSE 0 END AS is_freezing,
    CASE WHEN tavg > 0 AND tavg <= 7 THEN 1 ELSE 0 END AS is_very_cold,
    CASE WHEN tavg > 7 AND tavg <= 16 THEN 1 ELSE 0 END AS is_cold,
    CASE WHEN tavg > 16 AND tavg <= 27 THEN 1 ELSE 0 END AS is_comfortable,
    CASE WHEN tavg > 27 AND tavg <= 35 THEN 1 ELSE 0 END AS is_hot,
    CASE WHEN tavg > 35 THEN 1 ELSE 0 END AS is_extreme_heat,
    CASE WHEN prcp > 0.1 THEN 1 ELSE 0 END AS has_rain,
    CASE WHEN prcp > 10 THEN 1 ELSE 0 END AS has_heavy_rain,
    CASE WHEN snow > 0 AND tavg <= 2 THEN 1 ELSE 0 END AS has_snow,
    CASE WHEN snow > 150 AND tavg <= 2 THEN 1 ELSE 0 END AS has_heavy_snow,
    CASE WHEN wspd > 30 THEN 1 ELSE 0 END AS has_high_wind,
    tmax - tmin AS temp_range
  FROM imputed
),
panel AS (
  SELECT *, CAST(least(4,
      (CASE WHEN is_freezing = 1 OR is_extreme_heat = 1 THEN 2 WHEN is_very_cold = 1 OR is_hot = 1 THEN 1 ELSE 0 END)
    + (CASE WHEN has_heavy_snow = 1 THEN 2 WHEN has_snow = 1 THEN 1 ELSE 0 END)
    + has_heavy_rain + has_high_wind) AS INTEGER) AS severity
  FROM flags
),
years AS (SELECT range AS y FROM range(2018, 2023)),
fixed_holidays AS (
  SELECT make_date(y, m, d) AS hd FROM years,
    (VALUES (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)) AS t(m, d, since)
  WHERE y >= since
),
holiday_dates AS (
  SELECT hd FROM fixed_holidays
  UNION SELECT hd - 1 FROM fixed_holidays WHERE isodow(hd) = 6
  UNION SELECT hd + 1 FROM fixed_holidays WHERE isodow(hd) = 7
  UNION SELECT make_date(y, m, 1) + CAST(((wd - isodow(make_date(y, m, 1)) + 7) % 7) + 7 * (n - 1) AS INTEGER)
  FROM years, (VALUES (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)) AS t(m, wd, n)
  UNION SELECT make_date(y, 5, 31) - CAST(((isodow(make_date(y, 5, 31)) - 1 + 7) % 7) AS INTEGER) FROM years
),
hol_flags AS (
  SELECT d, max(h) AS is_holiday, max(b) AS is_day_before_holiday, max(a) AS is_day_after_holiday FROM (
    SELECT hd AS d, 1 AS h, 0 AS b, 0 AS a FROM holiday_dates
    UNION ALL SELECT hd - 1, 0, 1, 0 FROM holiday_dates
    UNION ALL SELECT hd + 1, 0, 0, 1 FROM holiday_dates) GROUP BY d
),
abnormal AS (
  SELECT p.*, coalesce(h.is_holiday, 0) AS is_holiday,
    CASE WHEN oc_count = 0 THEN 1 ELSE 0 END AS flag_zero,
    CASE WHEN coalesce(h.is_holiday, 0) = 1
           OR (month(invoice_date) = 11 AND day(invoice_date) BETWEEN 25 AND 26)
           OR (month(invoice_date) = 12 AND day(invoice_date) BETWEEN 24 AND 26)
           OR (month(invoice_date) = 1 AND day(invoice_date) BETWEEN 1 AND 2) THEN 1 ELSE 0 END AS flag_holiday,
    avg(CASE WHEN invoice_date <= DATE '2022-12-31' THEN oc_count END)
      OVER (PARTITION BY p.store_id, isodow(invoice_date), month(invoice_date)) AS cell_m,
    coalesce(stddev_samp(CASE WHEN invoice_date <= DATE '2022-12-31' THEN oc_count END)
      OVER (PARTITION BY p.store_id, isodow(invoice_date), month(invoice_date)), 5) AS cell_s
  FROM panel p LEFT JOIN hol_flags h ON p.invoice_date = h.d
),
flagged AS (
  SELECT *, CASE WHEN flag_zero = 1 OR flag_holiday = 1 OR flag_outlier = 1 THEN 1 ELSE 0 END AS is_abnormal,
         least(1.0, 1.0 * flag_zero + 0.7 * flag_holiday + 0.5 * flag_outlier) AS p_abnormal,
         lag(has_heavy_rain, 1, 0) OVER sw AS heavy_rain_lag1,
         lag(has_heavy_rain, 2, 0) OVER sw AS heavy_rain_lag2,
         lag(has_heavy_rain, 3, 0) OVER sw AS heavy_rain_lag3,
         lag(has_heavy_snow, 1, 0) OVER sw AS heavy_snow_lag1,
         lag(has_heavy_snow, 2, 0) OVER sw AS heavy_snow_lag2,
         lag(has_heavy_snow, 3, 0) OVER sw AS heavy_snow_lag3,
         lag(severity, 1, 0) OVER sw AS severity_lag1,
         lag(severity, 2, 0) OVER sw AS severity_lag2,
         lag(severity, 3, 0) OVER sw AS severity_lag3,
         lead(has_heavy_rain, 1, 0) OVER sw AS heavy_rain_next,
         lead(has_heavy_snow, 1, 0) OVER sw AS heavy_snow_next
  FROM (SELECT *, CASE WHEN oc_count < cell_m - 2 * cell_s OR oc_count > cell_m + 2 * cell_s THEN 1 ELSE 0 END
               AS flag_outlier FROM abnormal)
  WINDOW sw AS (PARTITION BY store_id ORDER BY invoice_date)
),
clean_cells AS (
  SELECT *, avg(oc_count) OVER cw AS cell_mean,
         max(CASE WHEN invoice_date <= DATE '2022-12-31' THEN 1 ELSE 0 END) OVER cw AS cell_trained
  FROM flagged WHERE is_abnormal = 0 AND oc_count > 0
  WINDOW cw AS (PARTITION BY store_id, isodow(invoice_date), month(invoice_date), year(invoice_date))
),
clean AS (
  SELECT * FROM (SELECT *, 100.0 * (oc_count - cell_mean) / cell_mean AS pct_norm FROM clean_cells WHERE cell_trained = 1)
  WHERE pct_norm BETWEEN -60 AND 60
)
