"""Datasets by feature name, CSV files with different headers, and request joins that spare the hot store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from stormpanel.operators.dataset import UnknownFeatureError, build_dataset
from stormpanel.plans import models
from stormpanel.plans.study import Study


def test_any_column_can_be_lagged_or_averaged(spark, tiny_dir):
    panel = Study(spark, tiny_dir).panel
    names = ["tavg_lag_3", "oc_count_rollmean_7", "store_state", "market_id", "heavy_rain_lag_1", "snow_cm"]
    rows = build_dataset(panel, names, n_stores=2)
    assert rows.columns[5:] == names
    series = {}
    for r in sorted(rows.join(panel.select("store_id", "invoice_date", "tavg"), ["store_id", "invoice_date"]).collect(),
                    key=lambda r: r["invoice_date"]):
        series.setdefault(r["store_id"], []).append(r)
    assert len(series) == 2
    for days in series.values():
        for i, r in enumerate(days):
            assert r["tavg_lag_3"] == (days[i - 3]["tavg"] if i >= 3 else None)
            earlier = [x["oc_count"] for x in days[max(0, i - 7):i] if x["oc_count"] is not None]
            assert r["oc_count_rollmean_7"] == (pytest.approx(sum(earlier) / len(earlier)) if earlier else None)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    with pytest.raises(UnknownFeatureError, match="nothing_lag_2"):
        build_dataset(panel, ["tavg", "nothing_lag_2"])


def test_dataset_views_follow_the_cutoff_and_selectors(spark, tiny_dir):
    stores = Study(spark, tiny_dir).stores
    state = stores.join(Study(spark, tiny_dir).facts, "store_id").select("store_state").first()[0]
    found = {r["view"]: r for r in models.dataset_export(spark, tiny_dir, ["tavg_lag_1"], selectors={"store_state": [state]}).collect()}
    assert found["merged"]["n_rows"] == found["train"]["n_rows"] + found["valid"]["n_rows"] > 0
    valid = spark.read.parquet(found["valid"]["path"])
    assert valid.agg(F.min("invoice_date")).first()[0] >= dt.date(2022, 1, 1)
    assert {r[0] for r in valid.join(stores, "store_id").select("store_state").distinct().collect()} == {state}
