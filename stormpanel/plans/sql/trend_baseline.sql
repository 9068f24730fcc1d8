-- Each fact row's store weekday baseline (2021 median × clipped growth over 2019) and % against it.
WITH {panel_ctes},
base AS (
  SELECT store_id, isodow(invoice_date) - 1 AS dow, median(oc_count) AS b
  FROM facts WHERE year(invoice_date) = 2021 AND oc_count IS NOT NULL GROUP BY 1, 2
),
g AS (
  SELECT store_id, avg(CASE WHEN year(invoice_date) = 2021 THEN oc_count END) AS y1,
         avg(CASE WHEN year(invoice_date) = 2019 THEN oc_count END) AS y0
  FROM facts GROUP BY store_id
),
gr AS (
  SELECT store_id, CASE WHEN y1 / nullif(y0, 0) IS NULL THEN 1.0 ELSE least(greatest(y1 / y0, 0.85), 1.05) END AS growth FROM g
)
SELECT f.store_id, f.invoice_date, CAST(isodow(f.invoice_date) - 1 AS INTEGER) AS dow, gr.growth,
       base.b * gr.growth AS baseline,
       CASE WHEN base.b * gr.growth = 0 THEN NULL ELSE 100.0 * (f.oc_count - base.b * gr.growth) / (base.b * gr.growth) END
         AS pct_vs_baseline
FROM facts f LEFT JOIN gr ON f.store_id = gr.store_id
LEFT JOIN base ON f.store_id = base.store_id AND isodow(f.invoice_date) - 1 = base.dow
