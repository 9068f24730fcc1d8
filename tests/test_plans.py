"""Physical-plan checks: the panel plans stay partitioned by store and free of all-pairs joins and row UDFs."""

from __future__ import annotations

import re

import pytest

from stormpanel.operators import ml
from stormpanel.plans import forecasting, reports
from stormpanel.plans.study import Study


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_store_windows_share_one_store_exchange(spark, tiny_dir):
    """Lags, medians and cell statistics all run on the store partitioning, without a global window."""
    s = Study(spark, tiny_dir)
    plan = plan_text(s.flagged)
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, plan
    assert all("store_id" in spec for spec in windows), windows
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    store_level = [e for e in exchanges if e[0] == "hashpartitioning" and "store_id" in e[1]]
    assert store_level and all("invoice_date" not in e[1] for e in store_level), exchanges


def test_store_sketches_are_held_by_day_and_not_by_request(spark, tiny_dir):
    found = reports.approx_daily_store_reach(spark, tiny_dir)
    aggregates = re.findall(r"Aggregate\(keys=\[(.*?)\], functions=\[(.*)\]", plan_text(found))
    sketches = [keys for keys, functions in aggregates if "approx_count_distinct" in functions]
    assert sketches and all("request_id" not in keys for keys in sketches)
    assert found.count() == found.select("day").distinct().count() and found.filter("n_requests IS NULL OR approx_stores IS NULL").isEmpty()


def test_category_codes_meet_each_store_with_facts_once(spark, tiny_dir, monkeypatch):
    plans, cut = [], ml.cut_lineage
    monkeypatch.setattr(ml, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    forecasting.category_codes(spark, tiny_dir)
    assert re.search(r"Join LeftSemi.*?Aggregate \[store_id#\d+L?\], \[store_id", plans[0], re.S)
