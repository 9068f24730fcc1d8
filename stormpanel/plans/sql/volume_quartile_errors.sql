-- Errors of the weekday-mean forecast by store-size quartile, edges taken over rows of store mean demand.
WITH {panel_ctes},
{seasonal_ctes},
r AS (SELECT store_id, CAST(actual AS DOUBLE) AS y, pred AS p FROM seasonal WHERE actual IS NOT NULL),
sm AS (SELECT store_id, avg(y) AS m FROM r GROUP BY store_id),
rr AS (SELECT r.*, sm.m FROM r JOIN sm ON r.store_id = sm.store_id),
ed AS (SELECT quantile_cont(m, 0.25) AS e1, quantile_cont(m, 0.5) AS e2, quantile_cont(m, 0.75) AS e3, max(m) AS mx FROM rr),
q AS (
  SELECT rr.*, CASE WHEN m <= e1 THEN 1 WHEN m <= e2 THEN 2 WHEN m <= e3 THEN 3 ELSE 4 END AS quartile,
         e1, e2, e3, mx FROM rr, ed
)
SELECT CAST(quartile AS INTEGER) AS quartile, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores,
  any_value(CASE quartile WHEN 1 THEN e1 WHEN 2 THEN e2 WHEN 3 THEN e3 ELSE mx END) AS upper_edge,
  avg(abs(p - y)) AS mae, avg(p - y) AS bias
FROM q GROUP BY quartile
