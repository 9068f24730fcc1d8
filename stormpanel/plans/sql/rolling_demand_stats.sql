-- Trailing means and spread of oil changes over the previous 7, 14 and 28 rows of each store.
WITH {panel_ctes}
SELECT store_id, invoice_date,
  CASE WHEN count(oc_count) OVER w7 >= 3 THEN avg(oc_count) OVER w7 END AS oc_roll7,
  CASE WHEN count(oc_count) OVER w14 >= 7 THEN avg(oc_count) OVER w14 END AS oc_roll14,
  CASE WHEN count(oc_count) OVER w28 >= 14 THEN avg(oc_count) OVER w28 END AS oc_roll28,
  CASE WHEN count(oc_count) OVER w7 >= 3 THEN stddev_samp(oc_count) OVER w7 END AS oc_std7
FROM facts
WINDOW w7 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w28 AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
