-- Heavy-rain effect per market on clean days, with a normal CI, ranked from most harmed.
WITH {panel_ctes},
agg AS (
  SELECT market_id, count(*) AS n, avg(pct_norm) AS m, stddev_samp(pct_norm) AS s
  FROM clean WHERE has_heavy_rain = 1 AND market_id IS NOT NULL GROUP BY market_id HAVING count(*) >= 50
)
SELECT market_id, CAST(n AS BIGINT) AS n_days, m AS mean_pct, m - 1.96 * s / sqrt(n) AS ci_low,
       m + 1.96 * s / sqrt(n) AS ci_high, CAST(row_number() OVER (ORDER BY m, market_id) AS INTEGER) AS rank
FROM agg
