-- Heavy-rain effect on clean days for rows at or above versus below the 75th percentile of fleet dependency.
WITH {panel_ctes},
r AS (SELECT * FROM joined WHERE year(invoice_date) = 2021 AND oc_count IS NOT NULL),
dep AS (
  SELECT store_id, avg(CASE WHEN oc_count = 0 THEN NULL ELSE CAST(fleet_oc_count AS DOUBLE) / oc_count END) AS d
  FROM r GROUP BY store_id
),
c AS (SELECT clean.*, dep.d FROM clean JOIN dep ON clean.store_id = dep.store_id WHERE dep.d IS NOT NULL),
t AS (SELECT quantile_cont(d, 0.75) AS thr FROM c)
SELECT CASE WHEN d >= thr THEN 'high' ELSE 'low' END AS segment, any_value(thr) AS threshold,
       CAST(count(*) FILTER (WHERE has_heavy_rain = 1) AS BIGINT) AS n_days,
       avg(pct_norm) FILTER (WHERE has_heavy_rain = 1) AS mean_pct
FROM c, t GROUP BY 1
