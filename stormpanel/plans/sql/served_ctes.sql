-- Shared CTE: each served prediction once, NaN as NULL.
served AS (
  SELECT DISTINCT prediction_id, store_id, forecast_date, served_at,
    CASE WHEN NOT isnan(pred_invoice) THEN pred_invoice END AS inv, CASE WHEN NOT isnan(pred_oc) THEN pred_oc END AS oc,
    CASE WHEN NOT isnan(pred_fleet_oc) THEN pred_fleet_oc END AS fleet,
    CASE WHEN NOT isnan(pred_non_fleet_oc) THEN pred_non_fleet_oc END AS rest,
    CASE WHEN NOT isnan(oc_lower_95) THEN oc_lower_95 END AS lo, CASE WHEN NOT isnan(oc_upper_95) THEN oc_upper_95 END AS hi
  FROM served_predictions
)
