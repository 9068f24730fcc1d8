-- Clean store-days with demand as percent deviation from the store's weekday-month-year mean.
WITH {panel_ctes}
SELECT store_id, invoice_date, oc_count, cell_mean, pct_norm, severity FROM clean
