"""Landed-file reading, type coercion, header aliases, weather defaults, prototype flags and split exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormpanel.functions.weather import prototype_flags
from stormpanel.operators.panel import fill_weather_defaults
from stormpanel.sources.schemas import STORE_DAILY
from stormpanel.sources.tables import (MissingColumnError, coerce_types, read_table, standardize, write_split,
                                       write_table)


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="landed-")
    path = os.path.join(folder, "facts.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_read_table_takes_first_existing_path_and_coerces_csv(spark):
    path = _csv(" store_id ,invoice_date,invoice_count,oc_count,fleet_oc_count,loaded_at\n"
                "104233,2022-01-03,12,9,oops,2022-01-04 05:00:00\n"
                "104233,not a date,3.0,2,1,2022-01-05 06:00:00\n")
    df = read_table(spark, ["/no/such/file.parquet", path], STORE_DAILY)
    rows = df.orderBy("invoice_count").collect()
    assert df.schema == STORE_DAILY
    assert rows[0]["invoice_date"] is None and rows[0]["invoice_count"] == 3
    assert rows[1]["invoice_date"] == dt.date(2022, 1, 3) and rows[1]["fleet_oc_count"] is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, ["/no/such/file.parquet"], STORE_DAILY)


def test_read_table_fails_on_a_missing_required_column(spark):
    path = _csv("store_id,invoice_date\n1,2022-01-01\n")
    with pytest.raises(MissingColumnError):
        read_table(spark, [path], STORE_DAILY)


def test_parquet_round_trip_keeps_schema(spark):
    df = spark.createDataFrame([(1, dt.date(2022, 1, 1), 3, 2, 1, dt.datetime(2022, 1, 2))], STORE_DAILY)
    path = os.path.join(tempfile.mkdtemp(prefix="roundtrip-"), "facts.parquet")
    write_table(df, path)
    back = read_table(spark, [path], STORE_DAILY)
    assert back.schema == STORE_DAILY and [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_standardize_uses_first_alias_and_fills_optional(spark):
    df = spark.createDataFrame([(1, 2.5)], "`Store ID` long, TMAX double")
    out = standardize(df, {"store_id": ["store id", "storeid"], "tmax": ["max_temp"], "tmin": ["min_temp"]},
                      required=["store_id"])
    assert out.columns == ["store_id", "tmax", "tmin"] and tuple(out.collect()[0]) == (1, 2.5, None)
    with pytest.raises(MissingColumnError):
        standardize(df, {"oc_count": ["oc"]}, required=["oc_count"])


def test_coerce_types_turns_nan_and_bad_numbers_into_null(spark):
    df = spark.createDataFrame([("NaN", "x"), ("1.5", "7")], "tavg string, bay_count string")
    schema = T.StructType([T.StructField("tavg", T.DoubleType()), T.StructField("bay_count", T.IntegerType())])
    rows = coerce_types(df, schema).collect()
    assert (rows[0]["tavg"], rows[0]["bay_count"]) == (None, None)
    assert (rows[1]["tavg"], rows[1]["bay_count"]) == (1.5, 7)


def test_weather_defaults_fill_only_nulls(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None), (0.0, None, 4.0, 0.0, 0.0, 0.0)],
                               "tavg double, tmin double, tmax double, prcp double, snow double, wspd double")
    rows = fill_weather_defaults(df, wspd_default=10.0).collect()
    assert tuple(rows[0]) == (15.0, 10.0, 20.0, 0.0, 0.0, 10.0)
    assert tuple(rows[1]) == (0.0, -5.0, 4.0, 0.0, 0.0, 0.0)   # a real 0 °C stays 0


def test_prototype_flags(spark):
    df = spark.createDataFrame([(-5.0, 15.0, 5.0), (0.1, 0.0, 0.0), (None, None, None)],
                               "tmin double, prcp double, snow double")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in prototype_flags().items()]).collect()]
    assert got == [(1, 1, 1, 1, 1, 1), (0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0)]


def test_write_split_puts_the_cutoff_day_in_validation(spark):
    rows = [(1, dt.date(2021, 12, 31), 1, 1, 0, dt.datetime(2022, 1, 1)),
            (1, dt.date(2022, 1, 1), 1, 1, 0, dt.datetime(2022, 1, 2))]
    df = spark.createDataFrame(rows, STORE_DAILY)
    out = write_split(df, os.path.join(tempfile.mkdtemp(prefix="split-"), "panel"), "invoice_date", "2022-01-01")
    train = spark.read.parquet(out["train"]).select(F.max("invoice_date")).collect()[0][0]
    valid = spark.read.parquet(out["valid"]).select(F.min("invoice_date")).collect()[0][0]
    assert train == dt.date(2021, 12, 31) and valid == dt.date(2022, 1, 1)
    assert spark.read.parquet(out["merged"]).count() == 2
