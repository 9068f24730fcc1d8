-- Seven-day outlooks for weekly requests from the store's latest payload fetched by the request time.
WITH {panel_ctes},
{typical_ctes},
{history_ctes},
{effects_ctes},
{payload_ctes},
{outlook_ctes}
SELECT request_id, store_id, forecast_date, weather_class, typical_oc, pct_impact, predicted_oc, range_low, range_high
FROM outlook
