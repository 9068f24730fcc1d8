-- Service-mix ratios, retail oil changes, oil changes per bay and zero days per deduplicated fact row.
WITH {panel_ctes}
SELECT f.store_id, f.invoice_date,
  CASE WHEN invoice_count = 0 THEN NULL ELSE CAST(oc_count AS DOUBLE) / invoice_count END AS oc_ratio,
  CASE WHEN oc_count = 0 THEN NULL ELSE CAST(fleet_oc_count AS DOUBLE) / oc_count END AS fleet_ratio,
  oc_count - fleet_oc_count AS retail_oc,
  CAST(oc_count AS DOUBLE) / CASE WHEN s.bay_count = 0 THEN 1 ELSE s.bay_count END AS oc_per_bay,
  CASE WHEN oc_count = 0 THEN 1 ELSE 0 END AS is_zero_day
FROM facts f LEFT JOIN store_master s ON f.store_id = s.store_id
