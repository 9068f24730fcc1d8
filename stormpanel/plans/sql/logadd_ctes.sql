-- Shared CTEs: the log-additive forecast of 2022 store-days.
la_rows AS (
  SELECT j.store_id, j.invoice_date, j.oc_count,
    CASE WHEN coalesce(prcp, 0) <= 0 THEN 'rain_0' WHEN coalesce(prcp, 0) < 5 THEN 'rain_light'
         WHEN coalesce(prcp, 0) < 15 THEN 'rain_med' ELSE 'rain_heavy' END AS rb,
    CASE WHEN coalesce(snow, 0) <= 0 THEN 'snow_0' WHEN coalesce(snow, 0) < 2 THEN 'snow_light'
         WHEN coalesce(snow, 0) < 5 THEN 'snow_med' ELSE 'snow_heavy' END AS sb,
    CASE WHEN tmax IS NULL THEN 'heat_na' WHEN tmax < 30 THEN 'heat_ok' WHEN tmax < 35 THEN 'heat_hot'
         ELSE 'heat_extreme' END AS hb,
    CASE WHEN tmin IS NULL THEN 'cold_na' WHEN tmin <= -10 THEN 'cold_vcold' WHEN tmin <= -5 THEN 'cold_cold'
         WHEN tmin <= 0 THEN 'cold_freezing' ELSE 'cold_ok' END AS cb,
    CASE WHEN count(oc_count) OVER w7 >= 3 THEN avg(oc_count) OVER w7 END AS r7,
    CASE WHEN count(oc_count) OVER w28 >= 14 THEN avg(oc_count) OVER w28 END AS r28
  FROM joined j
  WINDOW w7 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w28 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
),
la_train AS (SELECT * FROM la_rows WHERE invoice_date < DATE '2022-01-01' AND oc_count IS NOT NULL),
la_dow AS (SELECT store_id, isodow(invoice_date) AS wd, avg(oc_count) AS m FROM la_train GROUP BY 1, 2),
la_store AS (SELECT store_id, avg(oc_count) AS m FROM la_train GROUP BY 1),
la_b AS (
  SELECT r.*, greatest(1e-6, coalesce(d.m, s.m, (SELECT avg(oc_count) FROM la_train))
         * CASE WHEN r7 / nullif(r28, 0) IS NULL THEN 1.0 ELSE least(greatest(r7 / r28, 0.7), 1.3) END) AS base
  FROM la_rows r LEFT JOIN la_dow d ON r.store_id = d.store_id AND isodow(r.invoice_date) = d.wd
  LEFT JOIN la_store s ON r.store_id = s.store_id
  WHERE r.invoice_date < DATE '2022-01-01' OR year(r.invoice_date) = 2022
),
la_lr AS (
  SELECT *, CASE WHEN oc_count + 1e-6 > 0 THEN ln((oc_count + 1e-6) / base) END AS l
  FROM la_b b WHERE invoice_date < DATE '2022-01-01' AND oc_count IS NOT NULL
),
la_e AS (
  SELECT 'rain' AS k, rb AS v, median(l) AS eff FROM la_lr GROUP BY rb
  UNION ALL SELECT 'snow', sb, median(l) FROM la_lr GROUP BY sb
  UNION ALL SELECT 'heat', hb, median(l) FROM la_lr GROUP BY hb
  UNION ALL SELECT 'cold', cb, median(l) FROM la_lr GROUP BY cb
),
logadd AS (
  SELECT b.store_id, b.invoice_date, b.oc_count AS actual, b.base,
    b.base * exp(coalesce(er.eff, 0) + coalesce(es.eff, 0) + coalesce(eh.eff, 0) + coalesce(ec.eff, 0)) AS pred
  FROM la_b b LEFT JOIN la_e er ON er.k = 'rain' AND er.v = b.rb LEFT JOIN la_e es ON es.k = 'snow' AND es.v = b.sb
  LEFT JOIN la_e eh ON eh.k = 'heat' AND eh.v = b.hb LEFT JOIN la_e ec ON ec.k = 'cold' AND ec.v = b.cb
  WHERE year(b.invoice_date) = 2022
)
