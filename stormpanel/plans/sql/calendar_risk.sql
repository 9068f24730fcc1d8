-- Abnormal-day risk from the calendar alone for every distinct store-day of the facts.
WITH {panel_ctes},
days AS (SELECT DISTINCT store_id, invoice_date FROM store_daily),
f AS (
  SELECT store_id, invoice_date, coalesce(is_holiday, 0) AS h, coalesce(is_day_before_holiday, 0) AS b,
         coalesce(is_day_after_holiday, 0) AS a,
         month(invoice_date) = 12 AND day(invoice_date) BETWEEN 24 AND 26 AS xmas,
         (month(invoice_date) = 11 AND day(invoice_date) BETWEEN 25 AND 26)
           OR (month(invoice_date) = 1 AND day(invoice_date) BETWEEN 1 AND 2) AS other_window
  FROM days LEFT JOIN hol_flags ON days.invoice_date = hol_flags.d
)
SELECT store_id, invoice_date,
  CASE WHEN xmas AND b = 1 THEN 1.0 WHEN h = 1 OR a = 1 OR xmas OR other_window THEN 0.7 ELSE 0.0 END AS p_abnormal
FROM f
