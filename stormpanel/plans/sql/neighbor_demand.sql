-- Brute-force neighbours, then same-day mean, median and count of their demand with lagged and trailing means.
WITH {panel_ctes},
s AS (
  SELECT DISTINCT ON (store_id) store_id, store_latitude AS la, store_longitude AS lo FROM store_master
  WHERE store_latitude IS NOT NULL AND store_longitude IS NOT NULL
),
d AS (
  SELECT a.store_id, b.store_id AS neighbor_id,
    2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin(radians(b.la - a.la) / 2), 2)
      + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS dist
  FROM s a JOIN s b ON a.store_id <> b.store_id
),
e AS (
  SELECT store_id, neighbor_id FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY dist, neighbor_id) AS k FROM d WHERE dist <= 80)
  WHERE k <= 5
),
nd AS (
  SELECT e.store_id, f.invoice_date, avg(f.oc_count) AS nb_mean, median(f.oc_count) AS nb_median, count(*) AS nb_count
  FROM e JOIN facts f ON e.neighbor_id = f.store_id WHERE f.oc_count IS NOT NULL GROUP BY 1, 2
),
x AS (
  SELECT f.store_id, f.invoice_date, nd.nb_mean, CAST(nd.nb_median AS DOUBLE) AS nb_median,
         CAST(coalesce(nd.nb_count, 0) AS BIGINT) AS nb_count
  FROM facts f LEFT JOIN nd ON f.store_id = nd.store_id AND f.invoice_date = nd.invoice_date
)
SELECT *, lag(nb_mean, 1) OVER w AS nb_mean_lag1, lag(nb_mean, 3) OVER w AS nb_mean_lag3,
  CASE WHEN count(nb_mean) OVER t >= 3 THEN avg(nb_mean) OVER t END AS nb_mean_roll7
FROM x
WINDOW w AS (PARTITION BY store_id ORDER BY invoice_date),
       t AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
