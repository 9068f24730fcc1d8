-- Sunday-closed flag, time-zone code, closed-today flag and bay capacity features per deduplicated fact row.
WITH {panel_ctes},
r AS (SELECT f.store_id, f.invoice_date, s.closed_day_description AS cd, s.time_zone_code AS tz, s.bay_count
      FROM facts f LEFT JOIN store_master s ON f.store_id = s.store_id),
m AS (SELECT median(CAST(bay_count AS DOUBLE)) AS med FROM r),
b AS (SELECT r.*, coalesce(CAST(bay_count AS DOUBLE), m.med) AS bays FROM r, m)
SELECT store_id, invoice_date, CASE WHEN cd = 'Sunday' THEN 1 ELSE 0 END AS sunday_closed,
  CASE tz WHEN 'EASTERN' THEN 0 WHEN 'CENTRAL' THEN 1 WHEN 'MOUNTAIN' THEN 2 WHEN 'PACIFIC' THEN 3 ELSE 0 END AS tz_code,
  CASE WHEN lower(trim(cd)) = lower(dayname(invoice_date)) THEN 1 ELSE 0 END AS closed_today,
  bays, ln(1 + bays) AS log_bays, CASE WHEN isodow(invoice_date) BETWEEN 4 AND 6 THEN 1 ELSE 0 END AS is_peak_day,
  CASE WHEN bays = 0 THEN NULL ELSE (CASE WHEN isodow(invoice_date) BETWEEN 4 AND 6 THEN 1 ELSE 0 END) / bays END
    AS capacity_pressure
FROM b
