-- Error metrics of the weekday-mean forecast overall and per store.
WITH {panel_ctes},
{seasonal_ctes},
r AS (SELECT store_id, CAST(actual AS DOUBLE) AS y, pred AS p FROM seasonal WHERE actual IS NOT NULL AND pred IS NOT NULL),
m AS (
  SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS store_id, count(*) AS n, avg(abs(p - y)) AS mae,
    avg((p - y) * (p - y)) AS mse, sum((p - y) * (p - y)) AS sse, var_pop(y) * count(*) AS sst, avg(p - y) AS bias,
    100.0 * sum(abs(p - y)) / (sum(abs(y)) + 1e-9) AS wape,
    100.0 * avg(CASE WHEN y >= 1 THEN abs(p - y) / abs(y) END) AS mape_masked,
    100.0 * avg(abs(p - y) / greatest(abs(y), 1.0)) AS mape_floored,
    quantile_cont(abs(p - y), 0.9) AS p90_abs, quantile_cont(abs(p - y), 0.95) AS p95_abs, max(abs(p - y)) AS max_abs
  FROM r
  UNION ALL
  SELECT 'store', store_id, count(*), avg(abs(p - y)), avg((p - y) * (p - y)), sum((p - y) * (p - y)),
    var_pop(y) * count(*), avg(p - y), 100.0 * sum(abs(p - y)) / (sum(abs(y)) + 1e-9),
    100.0 * avg(CASE WHEN y >= 1 THEN abs(p - y) / abs(y) END), 100.0 * avg(abs(p - y) / greatest(abs(y), 1.0)),
    quantile_cont(abs(p - y), 0.9), quantile_cont(abs(p - y), 0.95), max(abs(p - y))
  FROM r GROUP BY store_id
)
SELECT scope, store_id, CAST(n AS BIGINT) AS n, mae, mse, sqrt(mse) AS rmse,
       CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, bias, wape, mape_masked, mape_floored, p90_abs, p95_abs, max_abs
FROM m
