-- Shared CTE: the weekday-mean forecast of 2022 store-days fitted on earlier days.
train AS (SELECT * FROM facts WHERE invoice_date < DATE '2022-01-01' AND oc_count IS NOT NULL),
m_dow AS (SELECT store_id, isodow(invoice_date) AS wd, avg(oc_count) AS m FROM train GROUP BY 1, 2),
m_store AS (SELECT store_id, avg(oc_count) AS m FROM train GROUP BY 1),
seasonal AS (
  SELECT f.store_id, f.invoice_date, f.oc_count AS actual,
         coalesce(d.m, s.m, (SELECT avg(oc_count) FROM train)) AS pred
  FROM facts f LEFT JOIN m_dow d ON f.store_id = d.store_id AND isodow(f.invoice_date) = d.wd
  LEFT JOIN m_store s ON f.store_id = s.store_id
  WHERE year(f.invoice_date) = 2022
)
