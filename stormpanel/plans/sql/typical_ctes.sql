-- Shared CTEs: typical oil changes per store, weekday and month through the fallback chain.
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
),
wk AS (SELECT base.store_id, dow, b * growth AS w FROM base JOIN gr ON base.store_id = gr.store_id),
st AS (SELECT store_id, avg(w) AS s FROM wk GROUP BY store_id),
mo AS (
  SELECT store_id, isodow(invoice_date) - 1 AS dow, month(invoice_date) AS month, median(oc_count) AS m
  FROM facts WHERE year(invoice_date) = 2022 AND oc_count IS NOT NULL GROUP BY 1, 2, 3
),
grid AS (
  SELECT s.store_id, d.dow, m.month FROM (SELECT DISTINCT store_id FROM store_master) s,
    (SELECT range AS dow FROM range(0, 7)) d, (SELECT range AS month FROM range(1, 13)) m
),
typical AS (
  SELECT grid.store_id, CAST(grid.dow AS INTEGER) AS dow, CAST(grid.month AS INTEGER) AS month,
    coalesce(mo.m, wk.w, st.s, 45.0) AS typical_oc,
    CASE WHEN mo.m IS NOT NULL THEN 'month' WHEN wk.w IS NOT NULL THEN 'weekday' WHEN st.s IS NOT NULL THEN 'store'
         ELSE 'default' END AS source
  FROM grid LEFT JOIN mo ON grid.store_id = mo.store_id AND grid.dow = mo.dow AND grid.month = mo.month
  LEFT JOIN wk ON grid.store_id = wk.store_id AND grid.dow = wk.dow
  LEFT JOIN st ON grid.store_id = st.store_id
)
