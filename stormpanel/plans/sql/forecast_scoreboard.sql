-- Metrics of the weekday-mean and log-additive forecasts on the same store-days.
WITH {panel_ctes},
{seasonal_ctes},
{logadd_ctes},
j AS (
  SELECT s.actual AS y, s.pred AS a, l.pred AS b
  FROM seasonal s JOIN logadd l ON s.store_id = l.store_id AND s.invoice_date = l.invoice_date
  WHERE s.actual IS NOT NULL AND s.pred IS NOT NULL AND l.pred IS NOT NULL
),
u AS (SELECT 'seasonal' AS forecast, y, a AS p, b AS other FROM j UNION ALL SELECT 'log_additive', y, b, a FROM j),
m AS (
  SELECT forecast, count(*) AS n, avg(abs(p - y)) AS mae, sqrt(avg((p - y) ** 2)) AS rmse, avg(p - y) AS bias,
    100.0 * avg(CASE WHEN y >= 1 THEN abs(p - y) / y END) AS mape,
    count(*) FILTER (abs(p - y) < abs(other - y)) AS n_better
  FROM u GROUP BY forecast
)
SELECT m.*, b.mae - m.mae AS mae_gain, b.mape - m.mape AS mape_gain FROM m JOIN m b ON b.forecast = 'seasonal'
