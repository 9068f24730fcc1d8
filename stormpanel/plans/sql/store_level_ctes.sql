-- Shared CTEs: side-study effect per condition measured store by store.
sl_l AS (
  SELECT store_id, invoice_date, oc_count,
    CASE WHEN coalesce(prcp, 0) >= 10 THEN 'Heavy Rain' WHEN coalesce(snow, 0) >= 5 THEN 'Heavy Snow'
         WHEN coalesce(snow, 0) > 0 THEN 'Any Snow' WHEN coalesce(prcp, 0) > 0 THEN 'Light Rain'
         WHEN tavg <= 0 THEN 'Freezing (≤0°C)' WHEN tavg >= 27 AND tavg <= 35 THEN 'Hot (27–35°C)'
         WHEN tavg > 0 AND tavg <= 7 THEN 'Very Cold (0–7°C)' ELSE 'Clear / Mild (baseline)' END AS condition
  FROM joined WHERE oc_count > 0
),
sl_ref AS (
  SELECT *, coalesce(
    avg(CASE WHEN condition = 'Clear / Mild (baseline)' THEN CAST(oc_count AS DOUBLE) END) OVER (PARTITION BY store_id, month(invoice_date)),
    avg(CASE WHEN condition = 'Clear / Mild (baseline)' THEN CAST(oc_count AS DOUBLE) END) OVER (PARTITION BY store_id)) AS r
  FROM sl_l
),
sl_ps AS (
  SELECT store_id, condition, avg(100.0 * (oc_count - r) / r) AS store_pct FROM sl_ref WHERE r > 0 GROUP BY 1, 2
),
sl_a AS (SELECT condition, count(*) AS n, avg(store_pct) AS m, stddev_samp(store_pct) AS s FROM sl_ps GROUP BY condition),
sl_c AS (
  SELECT *, CASE WHEN n >= 2 THEN m - 1.96 * s / sqrt(n) END AS lo, CASE WHEN n >= 2 THEN m + 1.96 * s / sqrt(n) END AS hi FROM sl_a
),
store_level AS (
  SELECT condition, CAST(n AS BIGINT) AS n_stores, m AS mean_pct, lo AS ci_low, hi AS ci_high,
    CASE WHEN hi < 0 THEN 'negative impact' WHEN lo > 0 THEN 'positive impact' ELSE 'trend' END AS direction,
    CASE WHEN abs(m) >= 1 AND condition <> 'Clear / Mild (baseline)' THEN 'YES' ELSE 'NO' END AS headline
  FROM sl_c
)
