-- One row profiling the landed facts.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores,
  min(invoice_date) AS first_date, max(invoice_date) AS last_date,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, invoice_date FROM store_daily)) AS BIGINT) AS surplus_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_daily)) AS BIGINT) AS exact_copies,
  CAST(count(*) FILTER (WHERE invoice_count < 0 OR oc_count < 0 OR fleet_oc_count < 0) AS BIGINT) AS negative_rows,
  CAST(count(*) FILTER (WHERE store_id NOT IN (SELECT store_id FROM store_master WHERE store_id IS NOT NULL)) AS BIGINT) AS orphan_rows,
  avg(CASE WHEN invoice_count IS NULL THEN 1.0 ELSE 0.0 END) AS missing_invoice,
  avg(CASE WHEN oc_count IS NULL THEN 1.0 ELSE 0.0 END) AS missing_oc,
  avg(CASE WHEN fleet_oc_count IS NULL THEN 1.0 ELSE 0.0 END) AS missing_fleet
FROM store_daily
