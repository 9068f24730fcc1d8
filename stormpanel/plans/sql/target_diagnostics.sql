-- Error summary of the weekday-mean forecasts of invoices and of oil changes.
WITH {panel_ctes},
long AS (
  SELECT 'invoice_count' AS target, store_id, invoice_date, CAST(invoice_count AS DOUBLE) AS y FROM facts
  UNION ALL SELECT 'oc_count', store_id, invoice_date, CAST(oc_count AS DOUBLE) FROM facts
),
t AS (SELECT * FROM long WHERE invoice_date < DATE '2022-01-01' AND y IS NOT NULL),
by_day AS (SELECT target, store_id, isodow(invoice_date) AS wd, avg(y) AS m FROM t GROUP BY ALL),
by_store AS (SELECT target, store_id, avg(y) AS m FROM t GROUP BY ALL),
overall AS (SELECT target, avg(y) AS m FROM t GROUP BY ALL),
r AS (
  SELECT l.target, l.store_id, month(l.invoice_date) AS mo, y, coalesce(d.m, s.m, o.m) - y AS e,
    avg(y) OVER (PARTITION BY l.target, l.store_id) AS size
  FROM long l
  LEFT JOIN by_day d ON l.target = d.target AND l.store_id = d.store_id AND isodow(l.invoice_date) = d.wd
  LEFT JOIN by_store s ON l.target = s.target AND l.store_id = s.store_id
  LEFT JOIN overall o ON l.target = o.target
  WHERE year(l.invoice_date) = 2022 AND y IS NOT NULL
),
edges AS (SELECT target, quantile_cont(size, 0.25) AS e1, quantile_cont(size, 0.75) AS e3 FROM r GROUP BY target),
months AS (SELECT target, mo, avg(abs(e)) AS mae FROM r GROUP BY ALL),
stores AS (SELECT target, store_id, avg(abs(e)) AS mae FROM r GROUP BY ALL),
wm AS (SELECT * FROM months QUALIFY row_number() OVER (PARTITION BY target ORDER BY mae DESC, mo) = 1),
ws AS (SELECT * FROM stores QUALIFY row_number() OVER (PARTITION BY target ORDER BY mae DESC, store_id) = 1)
SELECT r.target, count(*) AS n, avg(abs(e)) AS mae, avg(e) AS bias, any_value(wm.mo) AS worst_month,
  any_value(wm.mae) AS worst_month_mae, any_value(ws.store_id) AS worst_store, any_value(ws.mae) AS worst_store_mae,
  avg(abs(e)) FILTER (size <= e1) AS low_volume_mae, avg(abs(e)) FILTER (size > e3) AS very_high_volume_mae,
  count(*) FILTER (e < 0) AS n_under, count(*) FILTER (e > 0) AS n_over
FROM r JOIN edges ON r.target = edges.target JOIN wm ON r.target = wm.target JOIN ws ON r.target = ws.target
GROUP BY r.target
