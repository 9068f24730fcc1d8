-- Shared CTEs: days of weather-impact requests for stores with facts, classified, with typical demand and the
-- store or network effect of their class.
imp_req AS (
  SELECT DISTINCT ON (request_id) * FROM forecast_requests
  WHERE endpoint = 'weather_impact' AND start_date IS NOT NULL AND store_id IN (SELECT store_id FROM store_daily)
),
imp_days AS (
  SELECT request_id, store_id, CAST(i - 1 AS INTEGER) AS pos, CAST(start_date + CAST(i - 1 AS INTEGER) AS DATE) AS forecast_date,
         coalesce(weather[i].tavg, 15.0) AS t, coalesce(weather[i].prcp, 0) AS p, coalesce(weather[i].snow, 0) AS s,
         coalesce(weather[i].wspd, 0) AS ws
  FROM imp_req, range(1, coalesce(len(weather), 0) + 1) AS r(i)
),
imp_sev AS (
  SELECT *, (CASE WHEN t <= 0 THEN 2 WHEN t > 0 AND t <= 7 THEN 1 ELSE 0 END)
          + (CASE WHEN s > 150 AND t <= 2 THEN 2 WHEN s > 0 AND t <= 2 THEN 1 ELSE 0 END)
          + (CASE WHEN p > 10 THEN 1 ELSE 0 END) + (CASE WHEN ws > 30 THEN 1 ELSE 0 END) AS sev
  FROM imp_days
),
imp_class AS (
  SELECT *, CASE WHEN sev >= 3 THEN 'severe' WHEN s > 150 AND t <= 2 THEN 'heavy_snow' WHEN s > 0 AND t <= 2 THEN 'any_snow'
    WHEN p > 10 THEN 'heavy_rain' WHEN p > 0.1 THEN 'light_rain' WHEN ws > 30 THEN 'high_wind' WHEN t <= 0 THEN 'freezing'
    WHEN t > 0 AND t <= 7 THEN 'very_cold' WHEN t > 27 AND t <= 35 THEN 'hot' ELSE 'clear' END AS weather_class
  FROM imp_sev
),
class_map AS (
  SELECT * FROM (VALUES ('very_cold', 'Very Cold', 'Very Cold (0–7°C)'), ('hot', 'Hot', 'Hot (27–35°C)'),
    ('light_rain', 'Light Rain', 'Light Rain'), ('heavy_rain', 'Heavy Rain', 'Heavy Rain'),
    ('any_snow', 'Any Snow', 'Any Snow'), ('heavy_snow', 'Any Snow', 'Heavy Snow'),
    ('freezing', 'Freezing', 'Freezing (≤0°C)'), ('high_wind', NULL, 'High Wind'),
    ('severe', 'Severe Weather', 'Severe (score ≥ 3)')) AS m(weather_class, hist_condition, network_condition)
),
imp_typed AS (
  SELECT c.*, ty.typical_oc, m.hist_condition, m.network_condition
  FROM imp_class c LEFT JOIN typical ty ON c.store_id = ty.store_id AND isodow(c.forecast_date) - 1 = ty.dow
    AND month(c.forecast_date) = ty.month
  LEFT JOIN class_map m ON c.weather_class = m.weather_class
)
