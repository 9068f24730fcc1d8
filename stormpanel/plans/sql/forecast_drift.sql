-- Weekly error and coverage of the last prediction served before each day, against the facts.
WITH {panel_ctes},
{served_ctes},
last AS (
  SELECT * FROM served WHERE oc IS NOT NULL AND served_at < forecast_date
  QUALIFY row_number() OVER (PARTITION BY store_id, forecast_date ORDER BY served_at DESC, prediction_id DESC) = 1
)
SELECT l.store_id, CAST(date_trunc('week', l.forecast_date) AS DATE) AS week_start, count(*) AS n_predicted,
  count(f.oc_count) AS n_scored, avg(abs(oc - f.oc_count)) AS mae, avg(oc - f.oc_count) AS bias,
  avg(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL AND f.oc_count IS NOT NULL
      THEN CASE WHEN f.oc_count BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END END) AS coverage
FROM last l LEFT JOIN facts f ON l.store_id = f.store_id AND l.forecast_date = f.invoice_date
GROUP BY ALL
