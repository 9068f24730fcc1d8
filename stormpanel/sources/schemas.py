"""Explicit schemas of the landed raw tables.

Every raw table is read with one of these schemas instead of inferring types,
so a renamed or missing column fails loudly at the edge instead of silently
turning into NULLs further down the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

STORE_MASTER = T.StructType([
    T.StructField("store_id", _L),
    T.StructField("store_city", _S),
    T.StructField("store_state", _S),
    T.StructField("store_zip", _S),
    T.StructField("store_latitude", _D),
    T.StructField("store_longitude", _D),
    T.StructField("bay_count", T.IntegerType()),
    T.StructField("time_zone_code", _S),
    T.StructField("closed_day_description", _S),
    T.StructField("region_id", _L),
    T.StructField("market_id", _L),
    T.StructField("area_id", _L),
    T.StructField("marketing_area_id", _L),
])

STORE_DAILY = T.StructType([
    T.StructField("store_id", _L),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("invoice_count", _L),
    T.StructField("oc_count", _L),
    T.StructField("fleet_oc_count", _L),
    T.StructField("loaded_at", _TS),
])

WEATHER_MEASURES = ["tavg", "tmin", "tmax", "prcp", "snow", "wspd"]
WEATHER_EXTRA = ["wpgt", "wdir", "pres", "tsun"]

STORE_WEATHER = T.StructType([
    T.StructField("source_file", _S),
    T.StructField("store_id", _L),
    T.StructField("time", _TS),
    T.StructField("tavg", _D),
    T.StructField("tmin", _D),
    T.StructField("tmax", _D),
    T.StructField("prcp", _D),
    T.StructField("snow", _D),
    T.StructField("wdir", _D),
    T.StructField("wspd", _D),
    T.StructField("wpgt", _D),
    T.StructField("pres", _D),
    T.StructField("tsun", _D),
    T.StructField("fetched_at", _TS),
])

STATIONS = T.StructType([
    T.StructField("station_id", _S),
    T.StructField("station_name", _S),
    T.StructField("latitude", _D),
    T.StructField("longitude", _D),
    T.StructField("elevation", _D),
    T.StructField("state", _S),
    T.StructField("daily_start", T.DateType()),
    T.StructField("daily_end", T.DateType()),
])

STATION_DAILY = T.StructType([
    T.StructField("station_id", _S),
    T.StructField("obs_date", T.DateType()),
    T.StructField("tavg", _D),
    T.StructField("tmin", _D),
    T.StructField("tmax", _D),
    T.StructField("prcp", _D),
    T.StructField("snow", _D),
    T.StructField("wspd", _D),
])

FORECAST_PAYLOADS = T.StructType([
    T.StructField("fetch_id", _L),
    T.StructField("store_id", _L),
    T.StructField("fetched_at", _TS),
    T.StructField("payload", _S),
])

REQUEST_WEATHER_DAY = T.StructType([
    T.StructField("tavg", _D),
    T.StructField("prcp", _D),
    T.StructField("snow", _D),
    T.StructField("wspd", _D),
    T.StructField("tmin", _D),
    T.StructField("tmax", _D),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", _L),
    T.StructField("store_id", _L),
    T.StructField("received_at", _TS),
    T.StructField("endpoint", _S),
    T.StructField("start_date", T.DateType()),
    T.StructField("weather", T.ArrayType(REQUEST_WEATHER_DAY)),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("conversation_id", _L),
    T.StructField("turn", T.IntegerType()),
    T.StructField("role", _S),
    T.StructField("content", _S),
    T.StructField("sent_at", _TS),
])

SERVED_PREDICTIONS = T.StructType([
    T.StructField("prediction_id", _L),
    T.StructField("store_id", _L),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("served_at", _TS),
    T.StructField("pred_invoice", _D),
    T.StructField("pred_oc", _D),
    T.StructField("pred_fleet_oc", _D),
    T.StructField("pred_non_fleet_oc", _D),
    T.StructField("oc_lower_95", _D),
    T.StructField("oc_upper_95", _D),
])

RAW_TABLES: dict[str, T.StructType] = {
    "store_master": STORE_MASTER,
    "store_daily": STORE_DAILY,
    "store_weather": STORE_WEATHER,
    "stations": STATIONS,
    "station_daily": STATION_DAILY,
    "forecast_payloads": FORECAST_PAYLOADS,
    "forecast_requests": FORECAST_REQUESTS,
    "chat_messages": CHAT_MESSAGES,
    "served_predictions": SERVED_PREDICTIONS,
}

# Columns a job cannot run without; the rest of a schema may be absent in a
# landed file and is then read as NULL.
REQUIRED: dict[str, list[str]] = {
    "store_master": ["store_id"],
    "store_daily": ["store_id", "invoice_date", "invoice_count", "oc_count", "fleet_oc_count", "loaded_at"],
    "store_weather": ["source_file", "time", "fetched_at", *WEATHER_MEASURES],
    "stations": ["station_id", "latitude", "longitude"],
    "station_daily": ["station_id", "obs_date", *WEATHER_MEASURES],
    "forecast_payloads": ["fetch_id", "store_id", "fetched_at", "payload"],
    "forecast_requests": ["request_id", "store_id", "received_at", "endpoint", "start_date", "weather"],
    "chat_messages": ["conversation_id", "turn", "role", "content"],
    "served_predictions": [f.name for f in SERVED_PREDICTIONS],
}
