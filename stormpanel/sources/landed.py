"""Landed per-store weather files and forecast responses turned into typed daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormpanel.sources.schemas import WEATHER_EXTRA, WEATHER_MEASURES

# Store id as written in the landed weather file names:
# `cache/store_<id>.parquet` and `weather/store_id=<id>_daily.csv`.
STORE_FILE_PATTERN = r"store_(?:id=)?([0-9]+)"


def nan_to_null(c: str | F.Column) -> F.Column:
    """NaN becomes NULL; Spark would otherwise order NaN above every number."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def store_id_from_file(source_file: F.Column) -> F.Column:
    """The integer store id in a landed file name, NULL if the name carries none."""
    digits = F.regexp_extract(source_file, STORE_FILE_PATTERN, 1)
    return F.when(digits != "", digits.cast("bigint"))


def ingest_weather_files(raw: DataFrame) -> DataFrame:
    """One typed row per landed weather row, duplicates kept.

    The store id falls back to the number in the file name (rows from the CSV
    files carry it only there), the day is the date of `time`, and every
    measure has NaN turned into NULL. Nothing is imputed or dropped.
    """
    measures = [*WEATHER_MEASURES, *WEATHER_EXTRA]
    return raw.select(
        F.coalesce(F.col("store_id"), store_id_from_file(F.col("source_file"))).alias("store_id"),
        F.to_date("time").alias("weather_date"),
        *[nan_to_null(m).alias(m) for m in measures],
        F.col("fetched_at"),
        F.col("source_file"),
    )


_DAILY = T.StructType([
    T.StructField("time", T.ArrayType(T.StringType())),
    T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
    T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
    T.StructField("temperature_2m_mean", T.ArrayType(T.DoubleType())),
    T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    T.StructField("snowfall_sum", T.ArrayType(T.DoubleType())),
    T.StructField("windspeed_10m_max", T.ArrayType(T.DoubleType())),
])
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("daily", _DAILY),
])

# Values used when a forecast day lacks a reading: °C for temperatures,
# mm for precipitation and snow, km/h for wind.
FORECAST_DEFAULTS = {"tavg": 15.0, "tmin": 10.0, "tmax": 20.0, "prcp": 0.0, "snow": 0.0, "wspd": 0.0}


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_doc", F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))


def parse_forecast_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed forecast responses into daily rows and a quarantine.

    A payload is valid when it parses as JSON with an object `daily` holding an
    array `time`. Valid payloads give one row per position of `daily.time`;
    parallel arrays are read with `try_element_at`, so a short array or a null
    entry is NULL and then takes its default. Snowfall arrives in cm and is
    turned into mm. A real 0.0 stays 0.0. Invalid payloads go to the
    quarantine with their fetch id.
    """
    parsed = _parsed(payloads)
    valid = F.col("_doc.daily.time").isNotNull()
    good = parsed.filter(valid)
    bad = parsed.filter(~valid | F.col("_doc").isNull()).select(
        "fetch_id", "store_id", "fetched_at", "payload",
        F.lit("payload is not JSON with daily.time").alias("reason"))

    exploded = good.select("fetch_id", "store_id", "fetched_at", "_doc",
                           F.posexplode("_doc.daily.time").alias("pos", "day"))

    def at(name: str) -> F.Column:
        return F.try_element_at(F.col(f"_doc.daily.{name}"), F.col("pos") + 1)

    d = FORECAST_DEFAULTS
    rows = exploded.select(
        "fetch_id", "store_id", "fetched_at",
        F.to_date(F.try_to_timestamp(F.col("day"))).alias("forecast_date"),
        F.coalesce(at("temperature_2m_mean"), F.lit(d["tavg"])).alias("tavg"),
        F.coalesce(at("temperature_2m_min"), F.lit(d["tmin"])).alias("tmin"),
        F.coalesce(at("temperature_2m_max"), F.lit(d["tmax"])).alias("tmax"),
        F.coalesce(at("precipitation_sum"), F.lit(d["prcp"])).alias("prcp"),
        F.coalesce(at("snowfall_sum") * 10.0, F.lit(d["snow"])).alias("snow"),
        F.coalesce(at("windspeed_10m_max"), F.lit(d["wspd"])).alias("wspd"),
    )
    return rows, bad
