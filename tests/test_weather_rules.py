"""Boundary rows for the weather flags, severity scores and labels of each generation."""

from __future__ import annotations

import pytest

from stormpanel.functions.stats import cut_right_closed
from stormpanel.functions.weather import (bucket_columns, production_flags,
                                          severity_score, side_condition_columns)

# (tavg, prcp, snow, wspd) → production severity with heat counted, serving class.
BOUNDARY_ROWS = [
    (15.0, 0.1, 0.0, 30.0, 0, "clear"),
    (15.0, 10.0, 0.0, 0.0, 0, "light_rain"),
    (7.0, 10.1, 0.0, 0.0, 2, "heavy_rain"),
    (2.0, 0.0, 150.0, 0.0, 2, "any_snow"),
    (2.0, 0.0, 151.0, 0.0, 3, "severe"),
    (2.1, 0.0, 200.0, 0.0, 1, "very_cold"),
    (0.0, 0.0, 0.0, 0.0, 2, "freezing"),
    (-5.0, 12.0, 200.0, 35.0, 4, "severe"),
    (35.0, 0.0, 0.0, 0.0, 1, "hot"),
    (36.0, 0.0, 0.0, 0.0, 2, "clear"),
]


def test_null_weather_gives_zero_flags(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None)],
                               "tavg double, tmin double, tmax double, prcp double, snow double, wspd double")
    out = df.withColumns(production_flags()).withColumn("severity", severity_score()).collect()[0]
    assert out["severity"] == 0
    assert all(out[c] == 0 for c in ["is_freezing", "has_rain", "has_snow", "has_high_wind"])
    assert out["temp_range"] is None


def test_buckets_and_labels(spark):
    rows = [(0.0, 0.0, None, None), (4.9, 1.9, 29.9, 0.1), (5.0, 2.0, 30.0, 0.0), (15.0, 5.0, 35.0, -5.0),
            (None, None, 20.0, -10.0), (1.0, 0.0, 20.0, -4.9)]
    df = spark.createDataFrame(rows, "prcp double, snow double, tmax double, tmin double")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in bucket_columns().items()]).collect()]
    assert got == [
        ("rain_0", "snow_0", "heat_na", "cold_na", "sev_normal"),
        ("rain_light", "snow_light", "heat_ok", "cold_ok", "sev_normal"),
        ("rain_med", "snow_med", "heat_hot", "cold_freezing", "sev_freezing"),
        ("rain_heavy", "snow_heavy", "heat_extreme", "cold_cold", "sev_snow_heavy"),
        ("rain_0", "snow_0", "heat_ok", "cold_vcold", "sev_cold_extreme"),
        ("rain_light", "snow_0", "heat_ok", "cold_freezing", "sev_freezing"),
    ]


def test_side_conditions_first_match(spark):
    rows = [(20.0, 15.0, 10.0, 6.0), (20.0, 15.0, 0.0, 5.0), (20.0, 15.0, 0.0, 0.5), (20.0, 15.0, 0.1, 0.0),
            (0.0, -6.0, 0.0, 0.0), (27.0, 20.0, 0.0, 0.0), (7.0, 1.0, None, None), (None, None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "tavg double, tmin double, prcp double, snow double")
    cols = side_condition_columns()
    got = [(r[0], r[1]) for r in df.select(cols["condition"], cols["proto_severe"]).collect()]
    assert got == [("Heavy Rain", 1), ("Heavy Snow", 1), ("Any Snow", 0), ("Light Rain", 0),
                   ("Freezing (≤0°C)", 1), ("Hot (27–35°C)", 0), ("Very Cold (0–7°C)", 0),
                   ("Clear / Mild (baseline)", 0)]


@pytest.mark.parametrize("value,label", [(-30.0, None), (-29.9, "(-30, 0]"), (0.0, "(-30, 0]"), (0.1, "(0, 10]"),
                                         (50.0, "(30, 50]"), (50.1, None), (None, None)])
def test_right_closed_bins(spark, value, label):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(cut_right_closed("x", [-30, 0, 10, 20, 30, 50])).collect()[0][0] == label
