-- Every store and every day of 2018-2023 with the deduplicated counts, gaps explicit.
WITH {panel_ctes},
grid AS (
  SELECT s.store_id, CAST(d AS DATE) AS invoice_date
  FROM (SELECT DISTINCT store_id FROM store_master) s,
       range(DATE '2018-01-01', DATE '2024-01-01', INTERVAL 1 DAY) AS t(d)
)
SELECT g.store_id, g.invoice_date, f.invoice_count, f.oc_count, f.fleet_oc_count, f.store_id IS NULL AS is_gap
FROM grid g LEFT JOIN facts f ON g.store_id = f.store_id AND g.invoice_date = f.invoice_date
