-- Calendar columns and fixed holiday windows for every distinct store-day of the facts.
WITH days AS (SELECT DISTINCT store_id, invoice_date FROM store_daily)
SELECT store_id, invoice_date, CAST(isodow(invoice_date) - 1 AS INTEGER) AS dow, dayname(invoice_date) AS day_name,
  CAST(month(invoice_date) AS INTEGER) AS month, CAST(year(invoice_date) AS INTEGER) AS year,
  CAST(dayofyear(invoice_date) AS INTEGER) AS day_of_year, CAST(weekofyear(invoice_date) AS INTEGER) AS week_of_year,
  CAST(quarter(invoice_date) AS INTEGER) AS quarter, CASE WHEN isodow(invoice_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN month(invoice_date) IN (12, 1, 2) THEN 'winter' WHEN month(invoice_date) IN (3, 4, 5) THEN 'spring'
       WHEN month(invoice_date) IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season,
  CASE WHEN month(invoice_date) = 11 AND day(invoice_date) BETWEEN 25 AND 26 THEN 1 ELSE 0 END AS thanksgiving_window,
  CASE WHEN month(invoice_date) = 12 AND day(invoice_date) BETWEEN 24 AND 26 THEN 1 ELSE 0 END AS christmas_window,
  CASE WHEN month(invoice_date) = 1 AND day(invoice_date) BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS newyear_window,
  CASE WHEN month(invoice_date) = 7 AND day(invoice_date) BETWEEN 3 AND 5 THEN 1 ELSE 0 END AS july4_window,
  CASE WHEN month(invoice_date) = 9 AND day(invoice_date) BETWEEN 1 AND 2 THEN 1 ELSE 0 END AS laborday_window,
  CASE WHEN month(invoice_date) = 5 AND day(invoice_date) BETWEEN 27 AND 28 THEN 1 ELSE 0 END AS memday_window
FROM days
