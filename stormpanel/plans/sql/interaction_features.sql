-- Weather × market and region ids, fleet dependency × weather, bays × severity per panel row.
WITH {panel_ctes},
r AS (SELECT * FROM joined WHERE year(invoice_date) = 2021 AND oc_count IS NOT NULL),
dep AS (
  SELECT store_id, avg(CASE WHEN oc_count = 0 THEN NULL ELSE CAST(fleet_oc_count AS DOUBLE) / oc_count END) AS d
  FROM r GROUP BY store_id
)
SELECT p.store_id, p.invoice_date,
  tavg * market_id AS tavg_x_market, prcp * market_id AS prcp_x_market, snow * market_id AS snow_x_market,
  CAST(severity AS DOUBLE) * market_id AS severity_x_market, tavg * region_id AS tavg_x_region,
  prcp * region_id AS prcp_x_region, snow * region_id AS snow_x_region,
  CAST(severity AS DOUBLE) * region_id AS severity_x_region, dep.d * severity AS fleet_x_severity,
  dep.d * has_heavy_snow AS fleet_x_heavy_snow, dep.d * has_heavy_rain AS fleet_x_heavy_rain,
  CAST(bay_count AS DOUBLE) * severity AS bays_x_severity
FROM panel p LEFT JOIN dep ON p.store_id = dep.store_id
