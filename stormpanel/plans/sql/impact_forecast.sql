-- Per supplied day of weather-impact requests: class, typical demand, store or network effect, expected
-- demand and planning range.
WITH {panel_ctes},
{typical_ctes},
{history_ctes},
{effects_ctes},
{request_days_ctes},
k AS (
  SELECT d.*, CASE WHEN weather_class = 'clear' THEN 0.0 ELSE coalesce(h.pct_vs_normal, e.mean_pct, 0.0) END AS pct_impact
  FROM imp_typed d LEFT JOIN history h ON d.store_id = h.store_id AND d.hist_condition = h.condition
  LEFT JOIN effects e ON d.network_condition = e.condition
),
r AS (SELECT *, round_even(typical_oc * (1 + pct_impact / 100.0), 0) AS pt, round_even((0.15 * typical_oc + 3) * 1.3, 0) AS band FROM k)
SELECT request_id, pos, forecast_date, store_id, weather_class, typical_oc, pct_impact, CAST(pt AS BIGINT) AS expected_oc,
       CAST(greatest(0.0, pt - band) AS BIGINT) AS range_low, CAST(pt + band AS BIGINT) AS range_high
FROM r
