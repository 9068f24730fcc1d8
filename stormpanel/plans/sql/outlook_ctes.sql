-- Shared CTEs: seven-day outlook days of weekly requests from the latest payload fetched by the request time.
wk_req AS (
  SELECT DISTINCT ON (request_id) request_id, store_id, received_at, start_date FROM forecast_requests
  WHERE endpoint = 'predict_week' AND start_date IS NOT NULL AND store_id IN (SELECT store_id FROM store_master)
),
wk_fetches AS (SELECT DISTINCT store_id, fetch_id, fetched_at FROM payload_rows),
wk_chosen AS (
  SELECT * FROM (
    SELECT r.*, f.fetch_id, row_number() OVER (PARTITION BY r.request_id ORDER BY f.fetched_at DESC, f.fetch_id DESC) AS k
    FROM wk_req r JOIN wk_fetches f ON r.store_id = f.store_id AND f.fetched_at <= r.received_at)
  WHERE k = 1
),
wk_days AS (
  SELECT c.request_id, c.store_id, c.start_date, p.forecast_date, p.tavg AS t, p.prcp AS pr, p.snow AS s, p.wspd AS ws
  FROM wk_chosen c JOIN payload_rows p ON c.fetch_id = p.fetch_id
  WHERE p.forecast_date BETWEEN c.start_date AND c.start_date + 6
),
wk_sev AS (
  SELECT *, (CASE WHEN t <= 0 THEN 2 WHEN t > 0 AND t <= 7 THEN 1 ELSE 0 END)
          + (CASE WHEN s > 150 AND t <= 2 THEN 2 WHEN s > 0 AND t <= 2 THEN 1 ELSE 0 END)
          + (CASE WHEN pr > 10 THEN 1 ELSE 0 END) + (CASE WHEN ws > 30 THEN 1 ELSE 0 END) AS sv
  FROM wk_days
),
wk_cls AS (
  SELECT *, CASE WHEN sv >= 3 THEN 'severe' WHEN s > 150 AND t <= 2 THEN 'heavy_snow' WHEN s > 0 AND t <= 2 THEN 'any_snow'
    WHEN pr > 10 THEN 'heavy_rain' WHEN pr > 0.1 THEN 'light_rain' WHEN ws > 30 THEN 'high_wind' WHEN t <= 0 THEN 'freezing'
    WHEN t > 0 AND t <= 7 THEN 'very_cold' WHEN t > 27 AND t <= 35 THEN 'hot' ELSE 'clear' END AS weather_class
  FROM wk_sev
),
wk_class_map AS (
  SELECT * FROM (VALUES ('very_cold', 'Very Cold', 'Very Cold (0–7°C)'), ('hot', 'Hot', 'Hot (27–35°C)'),
    ('light_rain', 'Light Rain', 'Light Rain'), ('heavy_rain', 'Heavy Rain', 'Heavy Rain'),
    ('any_snow', 'Any Snow', 'Any Snow'), ('heavy_snow', 'Any Snow', 'Heavy Snow'),
    ('freezing', 'Freezing', 'Freezing (≤0°C)'), ('high_wind', NULL, 'High Wind'),
    ('severe', 'Severe Weather', 'Severe (score ≥ 3)')) AS m(weather_class, hist_condition, network_condition)
),
wk_k AS (
  SELECT c.request_id, c.store_id, c.start_date, c.forecast_date, c.weather_class, ty.typical_oc,
    CASE WHEN c.weather_class = 'clear' THEN 0.0 ELSE coalesce(h.pct_vs_normal, e.mean_pct, 0.0) END AS pct_impact
  FROM wk_cls c LEFT JOIN typical ty ON c.store_id = ty.store_id AND isodow(c.forecast_date) - 1 = ty.dow
    AND month(c.forecast_date) = ty.month
  LEFT JOIN wk_class_map m ON c.weather_class = m.weather_class
  LEFT JOIN history h ON c.store_id = h.store_id AND m.hist_condition = h.condition
  LEFT JOIN effects e ON m.network_condition = e.condition
),
wk_r AS (SELECT *, round_even(typical_oc * (1 + pct_impact / 100.0), 0) AS pt, round_even((0.15 * typical_oc + 3) * 1.3, 0) AS band FROM wk_k),
outlook AS (
  SELECT request_id, store_id, start_date, forecast_date, weather_class, typical_oc, pct_impact, CAST(pt AS BIGINT) AS predicted_oc,
         CAST(greatest(0.0, pt - band) AS BIGINT) AS range_low, CAST(pt + band AS BIGINT) AS range_high
  FROM wk_r
)
