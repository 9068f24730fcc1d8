"""Statistics, forecast arithmetic and table maintenance on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from stormpanel.functions.stats import t_two_sided_p
from stormpanel.operators import effects, forecast, ml
from stormpanel.sources.schemas import STORE_DAILY

D = dt.date
TS = dt.datetime


@pytest.mark.parametrize("t,dof,p", [(2.0, 10, 0.07338803477074), (-3.0, 5, 0.03009924789746),
                                     (0.0, 30, 1.0), (1.959963985, 1e7, 0.05)])
def test_student_t_p_values(t, dof, p):
    assert abs(t_two_sided_p(t, dof) - p) < 1e-6


def test_pre_storm_test_matches_pooled_t(spark):
    rnd = random.Random(1)
    rows = [(0, 0, 0, 1 if i % 5 == 0 else 0, 0, rnd.gauss(1.0 if i % 5 == 0 else 0.0, 3.0)) for i in range(400)]
    df = spark.createDataFrame(rows, "severity int, has_rain int, has_snow int, heavy_rain_next int, "
                                     "heavy_snow_next int, pct_norm double")
    got = effects.pre_storm_test(df).collect()[0]
    a = [r[5] for r in rows if r[3] == 1]
    b = [r[5] for r in rows if r[3] == 0]
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
    sp = ((len(a) - 1) * va + (len(b) - 1) * vb) / (len(a) + len(b) - 2)
    t = (ma - mb) / (sp * (1 / len(a) + 1 / len(b))) ** 0.5
    assert (got["n_pre"], got["n_base"]) == (80, 320)
    assert abs(got["t_stat"] - t) < 1e-9
    assert abs(got["p_value"] - t_two_sided_p(t, 398)) < 1e-12


def test_bootstrap_ci_is_close_to_normal_ci(spark):
    rnd = random.Random(5)
    rows = [(g, i, rnd.gauss(mu, 10.0)) for g, mu, n in (("a", 0.0, 1500), ("b", -5.0, 600), ("c", 1.0, 40))
            for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k long, x double")
    ci = {r["g"]: r for r in effects.bootstrap_mean_ci(df, "g", "x", ["g", "k"], n_boot=2000).collect()}
    for g in ("a", "b"):
        xs = [r[2] for r in rows if r[0] == g]
        m = sum(xs) / len(xs)
        s = (sum((x - m) ** 2 for x in xs) / (len(xs) - 1)) ** 0.5
        half = 1.96 * s / len(xs) ** 0.5
        assert abs(ci[g]["ci_low"] - (m - half)) < 0.15 * half
        assert abs(ci[g]["ci_high"] - (m + half)) < 0.15 * half
    assert ci["c"]["ci_low"] is None  # fewer than 50 values
    shuffled = effects.bootstrap_mean_ci(df.repartition(7).orderBy(F.rand(3)), "g", "x", ["g", "k"], n_boot=2000)
    for r in shuffled.collect():
        if r["ci_low"] is not None:
            assert abs(r["ci_low"] - ci[r["g"]]["ci_low"]) < 1e-9 and abs(r["ci_high"] - ci[r["g"]]["ci_high"]) < 1e-9


def test_bootstrap_ci_of_many_rows_in_few_blocks(spark):
    rows = spark.range(200_000).select(F.lit("a").alias("g"), F.col("id").alias("k"),
                                       (1000 + F.pmod(F.xxhash64("id"), F.lit(1000)) / 10.0).alias("x"))
    got = effects.bootstrap_mean_ci(rows, "g", "x", ["k"]).first()
    mean, spread = rows.agg(F.avg("x"), F.stddev("x")).first()
    half = 1.96 * spread / 200_000 ** 0.5
    assert abs(got["ci_low"] - (mean - half)) < 0.15 * half and abs(got["ci_high"] - (mean + half)) < 0.15 * half


def test_category_codes_follow_string_order_on_any_number_of_partitions(spark):
    names = [f"{i * 7919 % 5000}" for i in range(3000)]
    stores = spark.createDataFrame([(n, "even" if i % 2 else None, None) for i, n in enumerate(names)],
                                   "city string, side string, empty string")
    settings = {"spark.sql.shuffle.partitions": "4", "spark.sql.adaptive.coalescePartitions.enabled": "true"}
    before = {k: spark.conf.get(k, v) for k, v in settings.items()}
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            ranked, unseen = ml.fit_category_codes(stores, ["city", "side", "empty"])
            got = {(r["column_name"], r["value"]): r["code"] for r in ranked.collect()}
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
        assert got == {("city", n): i for i, n in enumerate(sorted(names))} | {("side", "even"): 0}
        assert {r["column_name"]: r["unseen_code"] for r in unseen.collect()} == {"city": 3000, "side": 1}


def test_reconcile_laws(spark):
    rows = [(100.0, 60.0, 50.0), (10.0, -5.0, 3.0), (50.0, 20.0, 5.0), (-1.0, 4.0, 4.0)]
    df = spark.createDataFrame(rows, "raw_invoice double, raw_non_fleet double, raw_fleet double")
    for r in forecast.reconcile(df).collect():
        assert 0 <= r["pred_fleet_oc"] <= r["pred_oc_total"] <= r["pred_invoice"]
        assert abs(r["pred_fleet_oc"] + r["pred_non_fleet_oc"] - r["pred_oc_total"]) < 1e-9


def test_residual_intervals_fall_back_to_global(spark):
    cal = [("sev_normal", float(y), 0.0) for y in range(-100, 101)] + [("sev_rain_heavy", -1.0, 0.0)] * 10
    cal_df = spark.createDataFrame(cal, "severity_label string, actual double, pred double")
    score = spark.createDataFrame([("sev_normal", 50.0), ("sev_rain_heavy", 50.0), ("sev_unseen", 1.0)],
                                  "severity_label string, pred double")
    got = {r["severity_label"]: r for r in forecast.residual_intervals(cal_df, score, min_rows=200).collect()}
    # Percentiles of residuals over the 211 calibration rows (global) or the 201 normal rows.
    assert got["sev_normal"]["lower"] == 0.0 and abs(got["sev_normal"]["upper"] - (50 + 95.0)) < 1e-9
    assert got["sev_unseen"]["lower"] == 0.0
    assert got["sev_rain_heavy"]["upper"] >= got["sev_rain_heavy"]["lower"] >= 0


def test_widen_for_risk(spark):
    df = spark.createDataFrame([(0.9, 10.0, 8.0, 12.0, 10.0), (0.7, 10.0, 8.0, 12.0, 0.0), (0.0, 10.0, 11.0, 12.0, None)],
                               "risk double, pred double, lower double, upper double, baseline double")
    got = forecast.widen_for_risk(df).collect()
    assert (got[0]["lower"], got[0]["upper"], got[0]["warning"], got[0]["pct_vs_baseline"]) == (6.0, 15.0, True, 0.0)
    assert abs(got[1]["lower"] - 7.04) < 1e-9 and got[1]["pct_vs_baseline"] is None
    assert (got[2]["lower"], got[2]["warning"]) == (10.0, False)


def _landed(spark):
    rows = [(1, D(2021, 1, 1), 10, 8, 2, TS(2021, 1, 2)), (1, D(2021, 1, 1), 10, 8, 2, TS(2021, 1, 2)),
            (1, D(2021, 1, 1), 11, 9, 2, TS(2022, 3, 1)), (1, D(2021, 1, 2), 5, 4, 1, TS(2021, 1, 3)),
            (2, D(2021, 1, 1), 7, 7, 0, TS(2023, 6, 1)), (2, D(2021, 1, 1), 8, 7, 0, TS(2023, 6, 2))]
    return spark.createDataFrame(rows, STORE_DAILY)


@pytest.mark.parametrize("kind", ["continuous", "duplicates", "single", "equal"])
def test_exact_quantiles_match_numpy(spark, kind):
    import numpy as np
    from stormpanel.operators.evaluate import exact_quantiles
    rnd = random.Random(2)
    xs = {"continuous": [rnd.gauss(0, 10) for _ in range(5000)],
          "duplicates": [float(rnd.randint(0, 9)) for _ in range(5000)],
          "single": [3.5], "equal": [2.0] * 300}[kind]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,), (float("nan"),)], "x double")
    got = exact_quantiles(df, "x", [0.0, 0.025, 0.5, 0.9, 0.95, 1.0], bins=8, small=100)
    want = np.percentile(np.array(xs), [0, 2.5, 50, 90, 95, 100])
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, want)), (got, list(want))


def test_undefined_growth_and_momentum_are_one(spark):
    from stormpanel.operators.forecast import momentum_base
    from stormpanel.operators.profiles import clipped_growth
    rows = spark.createDataFrame([(None, 10.0, None, 5.0), (0.5, 10.0, 1.0, 0.0), (2.0, 10.0, 9.0, 3.0)],
                                 "raw double, m1 double, oc_roll7 double, oc_roll28 double")
    found = rows.select(clipped_growth(F.col("raw")).alias("growth"), momentum_base().alias("base")).collect()
    assert [r.growth for r in found] == [1.0, 0.85, 1.05]
    assert [r.base for r in found] == [10.0, 10.0, 13.0]


def test_grouped_quantiles_match_numpy(spark):
    import numpy as np
    from stormpanel.operators.evaluate import grouped_quantiles
    rnd = random.Random(3)
    groups = {"wide": [rnd.gauss(0, 1e6) for _ in range(4000)], "ties": [float(rnd.randint(0, 5)) for _ in range(3000)],
              "near": [1 + rnd.random() * 1e-12 for _ in range(500)], "one": [7.0], None: [1.0, 2.0, 4.0], "empty": []}
    rows = [(g, x) for g, xs in groups.items() for x in [*xs, None, float("nan")]]
    df = spark.createDataFrame(rows, "label string, x double")
    qs = [0.0, 0.025, 0.5, 0.95, 1.0]
    got = {r["label"]: r["quantiles"] for r in grouped_quantiles(df, ["label"], "x", qs, bins=8).collect()}
    assert got.keys() == groups.keys() - {"empty"}
    for g, found in got.items():
        assert np.allclose(found, np.quantile(groups[g], qs), rtol=1e-15), g
    whole = grouped_quantiles(df, [], "x", [0.5]).collect()[0]["quantiles"][0]
    assert whole == np.median([x for xs in groups.values() for x in xs])
