-- Extreme weather on weekends and under capacity pressure, and snow in frost; weather before imputation.
WITH {panel_ctes},
m AS (SELECT median(CAST(bay_count AS DOUBLE)) AS med FROM joined),
f AS (
  SELECT store_id, invoice_date, isodow(invoice_date) >= 6 AS weekend, coalesce(snow, 0) AS snow,
    CASE WHEN prcp >= 15 THEN 1 ELSE 0 END AS rain_f, CASE WHEN snow >= 5 THEN 1 ELSE 0 END AS snow_f,
    CASE WHEN tmin <= 0 THEN 1 ELSE 0 END AS frost_f, CASE WHEN tmax >= 35 THEN 1 ELSE 0 END AS heat_f,
    CASE WHEN tmin <= -10 THEN 1 ELSE 0 END AS cold_f,
    CASE WHEN isodow(invoice_date) BETWEEN 4 AND 6 THEN 1.0 ELSE 0.0 END
      / nullif(coalesce(CAST(bay_count AS DOUBLE), med), 0) AS pressure
  FROM joined, m
)
SELECT store_id, invoice_date,
  CASE WHEN weekend THEN rain_f ELSE 0 END AS heavy_rain_weekend,
  CASE WHEN weekend THEN snow_f ELSE 0 END AS heavy_snow_weekend,
  CASE WHEN weekend THEN heat_f ELSE 0 END AS extreme_heat_weekend, snow * frost_f AS snow_freezing,
  rain_f * pressure AS heavy_rain_capacity, snow_f * pressure AS heavy_snow_capacity,
  frost_f * pressure AS freezing_capacity, heat_f * pressure AS extreme_heat_capacity,
  cold_f * pressure AS extreme_cold_capacity
FROM f
