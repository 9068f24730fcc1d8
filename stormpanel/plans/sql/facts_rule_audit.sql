-- Violations per fact rule over deduplicated facts; duplicate keys counted on raw rows.
WITH {panel_ctes}
SELECT 'duplicate_key' AS rule, CAST((SELECT count(*) FROM store_daily)
       - (SELECT count(*) FROM (SELECT DISTINCT store_id, invoice_date FROM store_daily)) AS BIGINT) AS violations
UNION ALL SELECT 'negative_count', CAST(count(*) FILTER (WHERE invoice_count < 0 OR oc_count < 0 OR fleet_oc_count < 0) AS BIGINT) FROM facts
UNION ALL SELECT 'fleet_above_oc', CAST(count(*) FILTER (WHERE fleet_oc_count > oc_count) AS BIGINT) FROM facts
UNION ALL SELECT 'oc_above_invoices', CAST(count(*) FILTER (WHERE oc_count > invoice_count) AS BIGINT) FROM facts
UNION ALL SELECT 'null_count', CAST(count(*) FILTER (WHERE invoice_count IS NULL OR oc_count IS NULL OR fleet_oc_count IS NULL) AS BIGINT) FROM facts
