-- 2022 bounds from 2021 residual percentiles of a weekday-mean forecast fitted before 2021, per severity label.
WITH {panel_ctes},
{intervals_ctes}
SELECT store_id, invoice_date, severity_label, pred, lower, upper FROM intervals
