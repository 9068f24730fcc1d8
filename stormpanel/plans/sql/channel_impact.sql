-- Fleet, retail and total demand on calm days, shares, and % change in heavy rain and any snow.
WITH {panel_ctes},
d AS (
  SELECT severity, has_heavy_rain, has_snow, CAST(fleet_oc_count AS DOUBLE) AS fleet,
         CAST(oc_count - fleet_oc_count AS DOUBLE) AS retail, CAST(oc_count AS DOUBLE) AS total
  FROM flagged WHERE is_abnormal = 0 AND oc_count > 0 AND fleet_oc_count IS NOT NULL
),
l AS (
  SELECT 'fleet' AS channel, severity, has_heavy_rain, has_snow, fleet AS v FROM d
  UNION ALL SELECT 'retail', severity, has_heavy_rain, has_snow, retail FROM d
  UNION ALL SELECT 'total', severity, has_heavy_rain, has_snow, total FROM d
),
a AS (
  SELECT channel, avg(CASE WHEN severity = 0 THEN v END) AS normal_mean,
         avg(CASE WHEN has_heavy_rain = 1 THEN v END) AS r, avg(CASE WHEN has_snow = 1 THEN v END) AS s
  FROM l GROUP BY channel
)
SELECT channel, normal_mean, normal_mean / (SELECT normal_mean FROM a WHERE channel = 'total') AS share,
       100.0 * (r - normal_mean) / normal_mean AS heavy_rain_pct, 100.0 * (s - normal_mean) / normal_mean AS snow_pct
FROM a
