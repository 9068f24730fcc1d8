-- Older impact forecast: pct from the store's rain and snow sensitivities by class, plain ±(0.15·typical + 3) range.
WITH {panel_ctes},
{typical_ctes},
{effects_ctes},
{request_days_ctes},
sw AS (
  SELECT store_id, oc_count, has_heavy_rain, has_snow, severity,
    CASE year(invoice_date) WHEN 2018 THEN 0.5 WHEN 2019 THEN 0.7 WHEN 2020 THEN 0.3 WHEN 2021 THEN 1.0 ELSE 0.5 END AS w
  FROM panel WHERE oc_count IS NOT NULL
),
sa AS (
  SELECT store_id,
    sum(CASE WHEN has_heavy_rain = 1 THEN w * oc_count END) / sum(CASE WHEN has_heavy_rain = 1 THEN w END) AS rain,
    sum(CASE WHEN has_snow = 1 THEN w * oc_count END) / sum(CASE WHEN has_snow = 1 THEN w END) AS snow,
    sum(CASE WHEN severity = 0 THEN w * oc_count END) / sum(CASE WHEN severity = 0 THEN w END) AS calm
  FROM sw GROUP BY store_id
),
prof AS (
  SELECT store_id, (coalesce(CASE WHEN calm = 0 THEN NULL ELSE rain / calm END, 0.947) - 1) * 100 AS rain_pct,
         (coalesce(CASE WHEN calm = 0 THEN NULL ELSE snow / calm END, 0.960) - 1) * 100 AS snow_pct
  FROM sa
),
k AS (
  SELECT d.*, CASE d.weather_class WHEN 'clear' THEN 0.0 WHEN 'light_rain' THEN 0.4 * rain_pct
    WHEN 'heavy_rain' THEN 1.0 * rain_pct WHEN 'severe' THEN 0.8 * rain_pct WHEN 'any_snow' THEN 0.6 * snow_pct
    ELSE coalesce(e.mean_pct, 0.0) END AS pct_impact
  FROM imp_typed d LEFT JOIN prof ON d.store_id = prof.store_id LEFT JOIN effects e ON d.network_condition = e.condition
),
r AS (SELECT *, typical_oc * (1 + pct_impact / 100.0) AS ex, 0.15 * typical_oc + 3 AS band FROM k)
SELECT request_id, pos, pct_impact, CAST(round_even(ex, 0) AS BIGINT) AS expected_oc,
       CAST(round_even(greatest(0.0, ex - band), 0) AS BIGINT) AS range_low, CAST(round_even(ex + band, 0) AS BIGINT) AS range_high,
       abs(pct_impact) < 0.1 AS no_impact
FROM r
