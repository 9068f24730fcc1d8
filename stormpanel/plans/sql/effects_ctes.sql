-- Shared CTEs: the network weather-effect table.
eff_tagged AS (
  SELECT 'Clear / Mild (baseline)' AS condition, pct_norm FROM clean WHERE severity = 0 AND has_rain = 0 AND has_snow = 0
  UNION ALL SELECT 'Light Rain', pct_norm FROM clean WHERE has_rain = 1 AND has_heavy_rain = 0
  UNION ALL SELECT 'Heavy Rain', pct_norm FROM clean WHERE has_heavy_rain = 1
  UNION ALL SELECT 'Any Snow', pct_norm FROM clean WHERE has_snow = 1 AND has_heavy_snow = 0
  UNION ALL SELECT 'Heavy Snow', pct_norm FROM clean WHERE has_heavy_snow = 1
  UNION ALL SELECT 'Freezing (≤0°C)', pct_norm FROM clean WHERE is_freezing = 1
  UNION ALL SELECT 'Very Cold (0–7°C)', pct_norm FROM clean WHERE is_very_cold = 1
  UNION ALL SELECT 'Hot (27–35°C)', pct_norm FROM clean WHERE is_hot = 1
  UNION ALL SELECT 'High Wind', pct_norm FROM clean WHERE has_high_wind = 1
  UNION ALL SELECT 'Severe (score ≥ 3)', pct_norm FROM clean WHERE severity >= 3
  UNION ALL SELECT 'Day After Heavy Snow', pct_norm FROM clean WHERE heavy_snow_lag1 = 1 AND has_snow = 0
  UNION ALL SELECT 'Day 2 After Heavy Snow', pct_norm FROM clean WHERE heavy_snow_lag2 = 1 AND heavy_snow_lag1 = 0 AND has_snow = 0
  UNION ALL SELECT 'Day 3 After Heavy Snow', pct_norm FROM clean WHERE heavy_snow_lag3 = 1 AND heavy_snow_lag2 = 0 AND has_snow = 0
  UNION ALL SELECT 'Day After Heavy Rain', pct_norm FROM clean WHERE heavy_rain_lag1 = 1 AND has_rain = 0
),
eff_agg AS (
  SELECT condition, count(*) AS n_days, avg(pct_norm) AS m, stddev_samp(pct_norm) AS s FROM eff_tagged GROUP BY condition
),
effects AS (
  SELECT condition, CAST(n_days AS BIGINT) AS n_days, round(m, 2) AS mean_pct,
         round(m - 1.96 * s / sqrt(n_days), 3) AS ci_low, round(m + 1.96 * s / sqrt(n_days), 3) AS ci_high,
         CASE WHEN m + 1.96 * s / sqrt(n_days) < 0 OR m - 1.96 * s / sqrt(n_days) > 0 THEN 'YES' ELSE 'NO' END AS significant
  FROM eff_agg WHERE n_days >= 100
)
