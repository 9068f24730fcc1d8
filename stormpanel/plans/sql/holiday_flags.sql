-- US federal holiday, day-before and day-after flags for every distinct store-day of the facts.
WITH {panel_ctes},
days AS (SELECT DISTINCT store_id, invoice_date FROM store_daily)
SELECT store_id, invoice_date, coalesce(is_holiday, 0) AS is_holiday,
       coalesce(is_day_before_holiday, 0) AS is_day_before_holiday, coalesce(is_day_after_holiday, 0) AS is_day_after_holiday
FROM days LEFT JOIN hol_flags ON days.invoice_date = hol_flags.d
