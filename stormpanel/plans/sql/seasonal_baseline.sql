-- 2022 store-days predicted by the store's pre-2022 weekday mean, falling back to the store and global means.
WITH {panel_ctes},
{seasonal_ctes}
SELECT store_id, invoice_date, actual, pred FROM seasonal
