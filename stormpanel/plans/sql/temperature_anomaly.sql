-- Temperature departure from the trailing 30-row mean (at least 15 values), per store.
WITH {panel_ctes},
t AS (
  SELECT store_id, invoice_date, tavg,
    CASE WHEN count(tavg) OVER w >= 15 THEN avg(tavg) OVER w END AS tavg_mean_30
  FROM panel WINDOW w AS (PARTITION BY store_id ORDER BY invoice_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, invoice_date, tavg_mean_30, tavg - tavg_mean_30 AS tavg_anom_30 FROM t
