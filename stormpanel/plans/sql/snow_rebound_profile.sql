-- Mean normalised demand on the heavy-snow day and the three days after.
WITH {panel_ctes},
t AS (
  SELECT 0 AS "offset", pct_norm FROM clean WHERE has_heavy_snow = 1
  UNION ALL SELECT 1, pct_norm FROM clean WHERE heavy_snow_lag1 = 1 AND has_snow = 0
  UNION ALL SELECT 2, pct_norm FROM clean WHERE heavy_snow_lag2 = 1 AND heavy_snow_lag1 = 0 AND has_snow = 0
  UNION ALL SELECT 3, pct_norm FROM clean WHERE heavy_snow_lag3 = 1 AND heavy_snow_lag2 = 0 AND has_snow = 0
)
SELECT CAST("offset" AS INTEGER) AS "offset", CAST(count(*) AS BIGINT) AS n_days, avg(pct_norm) AS mean_pct
FROM t GROUP BY "offset" HAVING count(*) > 30
