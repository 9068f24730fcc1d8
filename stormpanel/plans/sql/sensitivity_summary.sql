-- Network headline of store rain sensitivity over stores with facts.
WITH {panel_ctes},
r AS (
  SELECT store_id, oc_count, has_heavy_rain, severity,
    CASE year(invoice_date) WHEN 2018 THEN 0.5 WHEN 2019 THEN 0.7 WHEN 2020 THEN 0.3 WHEN 2021 THEN 1.0 ELSE 0.5 END AS w
  FROM panel WHERE oc_count IS NOT NULL
),
a AS (
  SELECT store_id,
    sum(CASE WHEN has_heavy_rain = 1 THEN w * oc_count END) / sum(CASE WHEN has_heavy_rain = 1 THEN w END) AS rain,
    sum(CASE WHEN severity = 0 THEN w * oc_count END) / sum(CASE WHEN severity = 0 THEN w END) AS calm
  FROM r GROUP BY store_id
),
p AS (
  SELECT s.store_id, (coalesce(CASE WHEN calm = 0 THEN NULL ELSE rain / calm END, 0.947) - 1) * 100 AS x
  FROM (SELECT DISTINCT store_id FROM store_master WHERE store_id IN (SELECT store_id FROM store_daily)) s
  LEFT JOIN a ON s.store_id = a.store_id
)
SELECT CAST(count(*) AS BIGINT) AS n_stores, avg(x) AS mean_rain_impact,
  (SELECT store_id FROM p ORDER BY x, store_id LIMIT 1) AS most_sensitive_store,
  (SELECT store_id FROM p ORDER BY x DESC, store_id LIMIT 1) AS least_sensitive_store,
  CAST(count(*) FILTER (WHERE x < -5) AS BIGINT) AS stores_below_5, CAST(count(*) FILTER (WHERE x < -10) AS BIGINT) AS stores_below_10
FROM p
