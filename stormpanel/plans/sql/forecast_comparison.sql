-- The weekday-mean and log-additive forecasts of the same store-days side by side, with per-row gain.
WITH {panel_ctes},
{seasonal_ctes},
{logadd_ctes},
j AS (
  SELECT s.store_id, s.invoice_date, s.actual, s.pred AS pred_a, l.pred AS pred_b
  FROM seasonal s JOIN logadd l ON s.store_id = l.store_id AND s.invoice_date = l.invoice_date
  WHERE s.actual IS NOT NULL AND s.pred IS NOT NULL AND l.pred IS NOT NULL
)
SELECT *, abs(actual - pred_a) AS err_a, abs(actual - pred_b) AS err_b, abs(actual - pred_a) - abs(actual - pred_b) AS gain
FROM j
