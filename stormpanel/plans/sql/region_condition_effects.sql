-- Store-level condition effects averaged per region, every store counting once, with a normal 95% interval.
WITH {panel_ctes},
{history_ctes},
s AS (
  SELECT m.region_id, a.condition, a.n_days, 100.0 * (a.a - n.nm) / n.nm AS pct
  FROM hist_agg a JOIN hist_normal n ON a.store_id = n.store_id JOIN store_master m ON a.store_id = m.store_id
  WHERE a.n_days >= 5 AND m.region_id IS NOT NULL
)
SELECT region_id, condition, count(*) AS n_stores, CAST(sum(n_days) AS BIGINT) AS n_days, avg(pct) AS mean_pct,
  avg(pct) - 1.96 * stddev_samp(pct) / sqrt(count(*)) AS ci_low,
  avg(pct) + 1.96 * stddev_samp(pct) / sqrt(count(*)) AS ci_high
FROM s GROUP BY region_id, condition
