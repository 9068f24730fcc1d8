-- Bucketed weather and single severity label on un-imputed panel weather.
WITH {panel_ctes},
b AS (
  SELECT store_id, invoice_date, coalesce(prcp, 0) AS r, coalesce(snow, 0) AS s, tmax, tmin FROM joined
),
k AS (
  SELECT store_id, invoice_date, tmin,
    CASE WHEN r <= 0 THEN 'rain_0' WHEN r < 5 THEN 'rain_light' WHEN r < 15 THEN 'rain_med' ELSE 'rain_heavy' END AS rain_bucket,
    CASE WHEN s <= 0 THEN 'snow_0' WHEN s < 2 THEN 'snow_light' WHEN s < 5 THEN 'snow_med' ELSE 'snow_heavy' END AS snow_bucket,
    CASE WHEN tmax IS NULL THEN 'heat_na' WHEN tmax < 30 THEN 'heat_ok' WHEN tmax < 35 THEN 'heat_hot' ELSE 'heat_extreme' END AS heat_bucket,
    CASE WHEN tmin IS NULL THEN 'cold_na' WHEN tmin <= -10 THEN 'cold_vcold' WHEN tmin <= -5 THEN 'cold_cold'
         WHEN tmin <= 0 THEN 'cold_freezing' ELSE 'cold_ok' END AS cold_bucket
  FROM b
)
SELECT store_id, invoice_date, rain_bucket, snow_bucket, heat_bucket, cold_bucket,
  CASE WHEN snow_bucket = 'snow_heavy' THEN 'sev_snow_heavy' WHEN rain_bucket = 'rain_heavy' THEN 'sev_rain_heavy'
       WHEN heat_bucket = 'heat_extreme' THEN 'sev_heat_extreme' WHEN cold_bucket = 'cold_vcold' THEN 'sev_cold_extreme'
       WHEN tmin <= 0 THEN 'sev_freezing' ELSE 'sev_normal' END AS severity_label
FROM k
