-- Shared CTEs: per-store condition history on normal-demand days.
hist_days AS (SELECT * FROM flagged WHERE is_abnormal = 0 AND oc_count > 0),
hist_tagged AS (
  SELECT store_id, 'Normal (no weather)' AS condition, oc_count FROM hist_days WHERE severity = 0
  UNION ALL SELECT store_id, 'Light Rain', oc_count FROM hist_days WHERE has_rain = 1 AND has_heavy_rain = 0
  UNION ALL SELECT store_id, 'Heavy Rain', oc_count FROM hist_days WHERE has_heavy_rain = 1
  UNION ALL SELECT store_id, 'Any Snow', oc_count FROM hist_days WHERE has_snow = 1
  UNION ALL SELECT store_id, 'Freezing', oc_count FROM hist_days WHERE is_freezing = 1
  UNION ALL SELECT store_id, 'Very Cold', oc_count FROM hist_days WHERE is_very_cold = 1
  UNION ALL SELECT store_id, 'Hot', oc_count FROM hist_days WHERE is_hot = 1
  UNION ALL SELECT store_id, 'Severe Weather', oc_count FROM hist_days WHERE severity >= 3
),
hist_agg AS (SELECT store_id, condition, count(*) AS n_days, avg(oc_count) AS a FROM hist_tagged GROUP BY store_id, condition),
hist_normal AS (SELECT store_id, avg(oc_count) AS nm FROM hist_days WHERE severity = 0 GROUP BY store_id),
history AS (
  SELECT agg.store_id, condition, CAST(n_days AS BIGINT) AS n_days, round(a, 1) AS avg_oc,
         round(100.0 * (a - nm) / nm, 1) AS pct_vs_normal
  FROM hist_agg agg LEFT JOIN hist_normal normal ON agg.store_id = normal.store_id WHERE n_days >= 5
)
