-- Shared CTEs: 2022 bounds from 2021 residual percentiles of a weekday-mean forecast fitted before 2021, per severity label.
iv_train AS (SELECT * FROM facts WHERE invoice_date < DATE '2021-01-01' AND oc_count IS NOT NULL),
iv_dow AS (SELECT store_id, isodow(invoice_date) AS wd, avg(oc_count) AS m FROM iv_train GROUP BY 1, 2),
iv_store AS (SELECT store_id, avg(oc_count) AS m FROM iv_train GROUP BY 1),
iv_labels AS (
  SELECT store_id, invoice_date,
    CASE WHEN coalesce(snow, 0) >= 5 THEN 'sev_snow_heavy' WHEN coalesce(prcp, 0) >= 15 THEN 'sev_rain_heavy'
         WHEN tmax >= 35 THEN 'sev_heat_extreme' WHEN tmin <= -10 THEN 'sev_cold_extreme'
         WHEN tmin <= 0 THEN 'sev_freezing' ELSE 'sev_normal' END AS severity_label
  FROM joined
),
iv_pred AS (
  SELECT f.store_id, f.invoice_date, l.severity_label, f.oc_count AS actual,
         coalesce(d.m, s.m, (SELECT avg(oc_count) FROM iv_train)) AS pred
  FROM facts f LEFT JOIN iv_dow d ON f.store_id = d.store_id AND isodow(f.invoice_date) = d.wd
  LEFT JOIN iv_store s ON f.store_id = s.store_id
  LEFT JOIN iv_labels l ON f.store_id = l.store_id AND f.invoice_date = l.invoice_date
  WHERE year(f.invoice_date) IN (2021, 2022)
),
iv_cal AS (SELECT severity_label, actual - pred AS r FROM iv_pred WHERE year(invoice_date) = 2021 AND actual IS NOT NULL),
iv_per AS (
  SELECT severity_label, quantile_cont(r, 0.025) AS lo, quantile_cont(r, 0.975) AS hi
  FROM iv_cal GROUP BY severity_label HAVING count(*) >= 200
),
iv_g AS (SELECT quantile_cont(r, 0.025) AS lo, quantile_cont(r, 0.975) AS hi FROM iv_cal),
iv_b AS (
  SELECT p.store_id, p.invoice_date, p.severity_label, p.actual, p.pred,
         greatest(0.0, p.pred + coalesce(per.lo, g.lo)) AS lower, p.pred + coalesce(per.hi, g.hi) AS hi_raw
  FROM iv_pred p LEFT JOIN iv_per per ON p.severity_label = per.severity_label CROSS JOIN iv_g g
  WHERE year(p.invoice_date) = 2022
),
intervals AS (
  SELECT store_id, invoice_date, severity_label, actual, pred, lower, greatest(lower, hi_raw) AS upper FROM iv_b
)
