-- The 50 largest misses of the weekday-mean forecast, ties by store and date.
WITH {panel_ctes},
{seasonal_ctes},
r AS (SELECT store_id, invoice_date, actual, pred, abs(actual - pred) AS abs_error FROM seasonal WHERE actual IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY abs_error DESC, store_id, invoice_date) AS INTEGER) AS rank,
       store_id, invoice_date, actual, pred, abs_error
FROM r ORDER BY abs_error DESC, store_id, invoice_date LIMIT 50
