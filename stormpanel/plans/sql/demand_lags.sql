-- Row lags of oil changes, invoices and fleet per store series, and each row's position.
WITH {panel_ctes}
SELECT store_id, invoice_date, lag(oc_count, 1) OVER w AS oc_lag1, lag(oc_count, 7) OVER w AS oc_lag7,
  lag(oc_count, 14) OVER w AS oc_lag14, lag(oc_count, 28) OVER w AS oc_lag28,
  lag(invoice_count, 1) OVER w AS inv_lag1, lag(invoice_count, 7) OVER w AS inv_lag7,
  lag(fleet_oc_count, 1) OVER w AS fleet_lag1, lag(fleet_oc_count, 7) OVER w AS fleet_lag7,
  CAST(row_number() OVER w - 1 AS INTEGER) AS time_index
FROM facts WINDOW w AS (PARTITION BY store_id ORDER BY invoice_date)
