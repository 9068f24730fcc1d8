-- Violations per rule in the log of served predictions.
WITH {served_ctes}
SELECT 'repeated_row' AS rule, (SELECT count(*) - count(DISTINCT prediction_id) FROM served_predictions) AS violations
UNION ALL SELECT 'missing_value', count(*) FROM served
  WHERE inv IS NULL OR oc IS NULL OR fleet IS NULL OR rest IS NULL OR lo IS NULL OR hi IS NULL
UNION ALL SELECT 'negative_prediction', count(*) FROM served WHERE least(inv, oc, fleet, rest) < -1e-6
UNION ALL SELECT 'negative_bound', count(*) FROM served WHERE least(lo, hi) < 0
UNION ALL SELECT 'bounds_crossed', count(*) FROM served WHERE lo > hi
UNION ALL SELECT 'oc_above_invoices', count(*) FROM served WHERE oc > inv + 1e-6
UNION ALL SELECT 'fleet_above_oc', count(*) FROM served WHERE fleet > oc + 1e-6
UNION ALL SELECT 'parts_off_total', count(*) FROM served WHERE abs(fleet + rest - oc) > 1e-3
