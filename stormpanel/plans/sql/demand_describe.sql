-- Summary statistics of counts and weather measures over the panel, with their correlation with oil changes.
WITH {panel_ctes},
l AS (
  SELECT 'invoice_count' AS column_name, CAST(invoice_count AS DOUBLE) AS v, CAST(oc_count AS DOUBLE) AS oc FROM panel
  UNION ALL SELECT 'oc_count', CAST(oc_count AS DOUBLE), CAST(oc_count AS DOUBLE) FROM panel
  UNION ALL SELECT 'fleet_oc_count', CAST(fleet_oc_count AS DOUBLE), CAST(oc_count AS DOUBLE) FROM panel
  UNION ALL SELECT 'tavg', tavg, CAST(oc_count AS DOUBLE) FROM panel
  UNION ALL SELECT 'prcp', prcp, CAST(oc_count AS DOUBLE) FROM panel
  UNION ALL SELECT 'snow', snow, CAST(oc_count AS DOUBLE) FROM panel
  UNION ALL SELECT 'wspd', wspd, CAST(oc_count AS DOUBLE) FROM panel
)
SELECT column_name, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max,
  corr(CASE WHEN v IS NOT NULL AND oc IS NOT NULL THEN v END, CASE WHEN v IS NOT NULL AND oc IS NOT NULL THEN oc END)
    AS corr_with_oc
FROM l GROUP BY column_name
