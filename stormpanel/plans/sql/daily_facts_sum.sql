-- Facts collapsed by summing every row that shares a store and day.
SELECT store_id, invoice_date, CAST(sum(invoice_count) AS BIGINT) AS invoice_count,
       CAST(sum(oc_count) AS BIGINT) AS oc_count, CAST(sum(fleet_oc_count) AS BIGINT) AS fleet_oc_count,
       CAST(count(*) AS BIGINT) AS n_rows
FROM store_daily GROUP BY store_id, invoice_date
