-- Errors of the weekday-mean forecast by store, month, weekday, severity and calendar risk.
WITH {panel_ctes},
{seasonal_ctes},
r AS (
  SELECT s.store_id, s.invoice_date, CAST(s.actual AS DOUBLE) AS y, s.pred AS p, p.severity,
    coalesce(h.is_holiday, 0) AS hh, coalesce(h.is_day_before_holiday, 0) AS hb, coalesce(h.is_day_after_holiday, 0) AS ha
  FROM seasonal s LEFT JOIN panel p ON s.store_id = p.store_id AND s.invoice_date = p.invoice_date
  LEFT JOIN hol_flags h ON s.invoice_date = h.d
  WHERE s.actual IS NOT NULL
),
k AS (
  SELECT *, CASE WHEN month(invoice_date) = 12 AND day(invoice_date) BETWEEN 24 AND 26 AND hb = 1 THEN 1.0
    WHEN hh = 1 OR ha = 1 OR (month(invoice_date) = 12 AND day(invoice_date) BETWEEN 24 AND 26)
      OR (month(invoice_date) = 11 AND day(invoice_date) BETWEEN 25 AND 26)
      OR (month(invoice_date) = 1 AND day(invoice_date) BETWEEN 1 AND 2) THEN 0.7 ELSE 0.0 END AS risk FROM r
),
l AS (
  SELECT 'store' AS dimension, CAST(store_id AS VARCHAR) AS value, y, p FROM k
  UNION ALL SELECT 'month', CAST(month(invoice_date) AS VARCHAR), y, p FROM k
  UNION ALL SELECT 'dow', CAST(isodow(invoice_date) - 1 AS VARCHAR), y, p FROM k
  UNION ALL SELECT 'severity', CAST(severity AS VARCHAR), y, p FROM k
  UNION ALL SELECT 'risk', CASE WHEN risk < 0.3 THEN 'low' ELSE 'high' END, y, p FROM k
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS n, avg(y) AS mean_actual, avg(p) AS mean_pred,
       avg(abs(p - y)) AS mae, avg(p - y) AS bias, quantile_cont(abs(p - y), 0.95) AS p95_abs
FROM l GROUP BY dimension, value
