-- Shared CTEs: daily rows of every valid forecast payload, with unit conversion and defaults.
valid_payloads AS (
  SELECT * FROM forecast_payloads
  WHERE json_valid(payload) AND json_type(json_extract(payload, '$.daily.time')) = 'ARRAY'
),
payload_days AS (SELECT p.*, i FROM valid_payloads p, range(0, CAST(json_array_length(json_extract(payload, '$.daily.time')) AS BIGINT)) AS t(i)),
payload_rows AS (
  SELECT fetch_id, store_id, fetched_at,
    TRY_CAST(json_extract_string(payload, '$.daily.time[' || i || ']') AS DATE) AS forecast_date,
    coalesce(TRY_CAST(json_extract(payload, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE), 15.0) AS tavg,
    coalesce(TRY_CAST(json_extract(payload, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE), 10.0) AS tmin,
    coalesce(TRY_CAST(json_extract(payload, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE), 20.0) AS tmax,
    coalesce(TRY_CAST(json_extract(payload, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE), 0.0) AS prcp,
    coalesce(TRY_CAST(json_extract(payload, '$.daily.snowfall_sum[' || i || ']') AS DOUBLE) * 10, 0.0) AS snow,
    coalesce(TRY_CAST(json_extract(payload, '$.daily.windspeed_10m_max[' || i || ']') AS DOUBLE), 0.0) AS wspd
  FROM payload_days
)
