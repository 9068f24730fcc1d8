-- Network totals and mean oil changes per day across reporting stores.
WITH {panel_ctes}
SELECT invoice_date, CAST(count(DISTINCT store_id) AS BIGINT) AS n_stores, CAST(sum(oc_count) AS BIGINT) AS total_oc,
       CAST(sum(invoice_count) AS BIGINT) AS total_invoices, CAST(sum(fleet_oc_count) AS BIGINT) AS total_fleet,
       avg(oc_count) AS mean_oc
FROM facts GROUP BY invoice_date
