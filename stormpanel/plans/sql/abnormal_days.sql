-- Abnormal-day flags: zero days, holidays and holiday windows, outliers against training history.
WITH {panel_ctes}
SELECT store_id, invoice_date, flag_zero, flag_holiday, flag_outlier, is_abnormal, p_abnormal FROM flagged
