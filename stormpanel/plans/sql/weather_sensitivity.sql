-- Per store: year-weighted demand on heavy-rain and any-snow days over that on severity-0 days.
WITH {panel_ctes},
r AS (
  SELECT store_id, oc_count, has_heavy_rain, has_snow, severity,
    CASE year(invoice_date) WHEN 2018 THEN 0.5 WHEN 2019 THEN 0.7 WHEN 2020 THEN 0.3 WHEN 2021 THEN 1.0 ELSE 0.5 END AS w
  FROM panel WHERE oc_count IS NOT NULL
),
a AS (
  SELECT store_id,
    sum(CASE WHEN has_heavy_rain = 1 THEN w * oc_count END) / sum(CASE WHEN has_heavy_rain = 1 THEN w END) AS rain,
    sum(CASE WHEN has_snow = 1 THEN w * oc_count END) / sum(CASE WHEN has_snow = 1 THEN w END) AS snow,
    sum(CASE WHEN severity = 0 THEN w * oc_count END) / sum(CASE WHEN severity = 0 THEN w END) AS calm
  FROM r GROUP BY store_id
)
SELECT store_id, CASE WHEN calm = 0 THEN NULL ELSE rain / calm END AS rain_sensitivity,
       CASE WHEN calm = 0 THEN NULL ELSE snow / calm END AS snow_sensitivity
FROM a
