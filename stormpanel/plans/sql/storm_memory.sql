-- Lagged storm flags, recent severity and post-storm and next-day indicators per panel day.
WITH {panel_ctes}
SELECT store_id, invoice_date, heavy_rain_lag1, heavy_rain_lag2, heavy_rain_lag3, heavy_snow_lag1, heavy_snow_lag2,
       heavy_snow_lag3, severity_lag1, severity_lag2, severity_lag3,
       CAST(severity_lag1 + severity_lag2 + severity_lag3 AS INTEGER) AS severity_3day,
       CASE WHEN has_heavy_snow = 0 AND (heavy_snow_lag1 = 1 OR heavy_snow_lag2 = 1) THEN 1 ELSE 0 END AS post_heavy_snow,
       CASE WHEN has_heavy_rain = 0 AND heavy_rain_lag1 = 1 THEN 1 ELSE 0 END AS post_heavy_rain,
       heavy_rain_next, heavy_snow_next
FROM flagged
