-- Coverage, width and MAE of the residual intervals for 2022 overall and on six overlapping weather scopes.
WITH {panel_ctes},
{intervals_ctes},
k AS (
  SELECT i.*, p.severity, p.has_heavy_rain, p.has_snow, p.is_freezing, p.has_high_wind
  FROM intervals i JOIN panel p ON i.store_id = p.store_id AND i.invoice_date = p.invoice_date
  WHERE i.actual IS NOT NULL
),
s AS (
  SELECT 'all' AS scope, * FROM k UNION ALL SELECT 'clear', * FROM k WHERE severity = 0
  UNION ALL SELECT 'heavy_rain', * FROM k WHERE has_heavy_rain = 1 UNION ALL SELECT 'any_snow', * FROM k WHERE has_snow = 1
  UNION ALL SELECT 'freezing', * FROM k WHERE is_freezing = 1 UNION ALL SELECT 'high_wind', * FROM k WHERE has_high_wind = 1
  UNION ALL SELECT 'severe', * FROM k WHERE severity >= 3
)
SELECT scope, CAST(count(*) AS BIGINT) AS n,
  avg(CASE WHEN actual >= lower AND actual <= upper THEN 1.0 ELSE 0.0 END) AS coverage,
  avg(upper - lower) AS mean_width, avg(abs(actual - pred)) AS mae
FROM s GROUP BY scope
