-- Errors of the weekday-mean forecast by the day's actual volume.
WITH {panel_ctes},
{seasonal_ctes},
r AS (
  SELECT CASE WHEN actual > 0 AND actual <= 10 THEN '(0, 10]' WHEN actual > 10 AND actual <= 30 THEN '(10, 30]'
    WHEN actual > 30 AND actual <= 60 THEN '(30, 60]' WHEN actual > 60 AND actual <= 100 THEN '(60, 100]'
    WHEN actual > 100 AND actual <= 200 THEN '(100, 200]' END AS volume_bin, actual, pred
  FROM seasonal
)
SELECT volume_bin, count(*) AS n, avg(actual) AS mean_actual, avg(pred) AS mean_pred, avg(abs(pred - actual)) AS mae,
  avg(pred - actual) AS bias
FROM r WHERE volume_bin IS NOT NULL GROUP BY volume_bin
