"""What the training runs learn from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stormpanel.operators import ml
from stormpanel.plans import forecasting, models


def test_hierarchical_run_predicts_with_models_of_all_days_before_the_scored_year(spark, tiny_dir, monkeypatch):
    boosted, last_days = ml.boosted, []

    class Recorded:
        def __init__(self, *args, **kwargs):
            self.model = boosted(*args, **kwargs)

        def fit(self, data):
            last_days.append(data.agg(F.max("invoice_date")).collect()[0][0])
            return self.model.fit(data)

    monkeypatch.setattr(ml, "boosted", Recorded)
    out = models.hierarchical_training_run(spark, tiny_dir, rounds=1)
    assert last_days == [dt.date(2021, 9, 30)] * 3 + [dt.date(2021, 12, 31)] * 3
    assert out.filter("oc_lower_95 > oc_upper_95 OR pred_oc_total > pred_invoice").count() == 0 < out.count()


def test_weather_ablation_builds_its_features_once(spark, tiny_dir, monkeypatch):
    build, built = models.ft.feature_table, []
    monkeypatch.setattr(models.ft, "feature_table", lambda *a: built.append(a) or build(*a))
    found = {r["target"]: r for r in models.weather_ablation(spark, tiny_dir).collect()}
    assert len(built) == 1 and set(found) == {"invoice_count", "oc_count"}
    assert all(r["delta"] == r["mae_without"] - r["mae_with"] and r["mae_with"] > 0 for r in found.values())


def mae(rows, actual="actual", pred="pred"):
    return rows.agg(F.avg(F.abs(F.col(actual) - F.col(pred)))).first()[0]


def test_point_forecast_beats_both_baselines(spark, small_dir, monkeypatch):
    fitted = []
    fit = models.fit_quantile_trees
    monkeypatch.setattr(models, "fit_quantile_trees", lambda *a, **k: fitted.append(fit(*a, **k)) or fitted[-1])
    out = models.point_model_l1(spark, small_dir).filter("actual IS NOT NULL").cache()
    assert len(fitted[0].trees["pred"].values) > 50
    keys = out.select(*models.KEY)
    assert keys.distinct().count() == out.count() > 1000 and out.filter("pred < 0").isEmpty()
    for baseline in (forecasting.seasonal_baseline_forecast, forecasting.log_additive_forecast):
        assert mae(out) < mae(baseline(spark, small_dir).join(keys, models.KEY))


def test_next_day_run_learns_from_all_days_and_keeps_its_bounds(spark, tiny_dir, monkeypatch):
    fit, last_days = models.fit_quantile_trees, []

    def recorded(rows, *args, **kwargs):
        if kwargs.get("rounds"):
            last_days.append(rows.agg(F.max("invoice_date")).first()[0])
        return fit(rows, *args, **kwargs)

    monkeypatch.setattr(models, "fit_quantile_trees", recorded)
    out = models.next_day_model_training(spark, tiny_dir)
    assert len(last_days) == 1 and last_days[0] >= dt.date(2022, 12, 25)
    assert out.select(*models.KEY).distinct().count() == out.count() > 0
    assert out.filter("lower_90 < 0 OR lower_90 > predicted_oc OR predicted_oc > upper_90 OR year(invoice_date) <> 2023").isEmpty()


def test_requested_days_take_the_newest_prediction_served_before_them(spark, tiny_dir):
    out = {(r["request_id"], r["pos"]): r for r in models.forecast_request_resolution(spark, tiny_dir).collect()}
    read = lambda name: spark.read.parquet(f"{tiny_dir}/{name}.parquet").distinct().collect()
    stores, served = {r["store_id"] for r in read("store_master")}, {}
    for p in sorted(read("served_predictions"), key=lambda p: (p["served_at"], p["prediction_id"])):
        if p["pred_oc"] is not None and p["pred_oc"] == p["pred_oc"]:
            served.setdefault((p["store_id"], p["forecast_date"]), []).append(p)
    asked = 0
    for r in spark.read.parquet(f"{tiny_dir}/forecast_requests.parquet").dropDuplicates(["request_id"]).collect():
        if r["endpoint"] not in ("predict_7days", "weather_impact"):
            continue
        for pos, day in enumerate(r["weather"] or [None]):
            asked += 1
            date = r["start_date"] and r["start_date"] + dt.timedelta(pos)
            held = [p for p in served.get((r["store_id"], date), []) if p["served_at"] <= r["received_at"]]
            warm = day is not None and day["tavg"] is not None and day["tavg"] == day["tavg"]
            want = ("unknown_store" if r["store_id"] not in stores else "no_date" if date is None else
                    "too_early" if date < dt.date(2022, 1, 1) else "stored" if held else "scored" if warm else "no_weather")
            found = out[r["request_id"], pos]
            assert found["status"] == want
            if want == "stored":
                assert found["predicted_oc"] == held[-1]["pred_oc"]
            assert (found["predicted_oc"] is not None) == (want in ("stored", "scored"))
    assert len(out) == asked


def test_years_never_seen_are_scored_by_month_and_severity(spark, tiny_dir):
    found = models.unseen_year_validation(spark, tiny_dir).collect()
    for year in {r["test_year"] for r in found}:
        n = {d: sum(r["n"] for r in found if r["test_year"] == year and r["dimension"] == d) for d in ("all", "month", "severity")}
        assert n["all"] == n["month"] == n["severity"] > 0
    assert {r["test_year"] for r in found} == {2022, 2023} and all(r["mae"] <= r["rmse"] + 1e-9 for r in found)


def test_error_percentiles_keep_their_rank_and_samples_their_rows(spark, small_dir):
    rows = forecasting.seasonal_baseline_forecast(spark, small_dir).filter("actual IS NOT NULL").collect()
    errors = sorted(abs(r["actual"] - r["pred"]) for r in rows)
    for r in forecasting.approx_error_percentiles(spark, small_dir).collect():
        low = sum(e < r["abs_error"] - 1e-9 for e in errors) + 1 - r["allowed_rank_error"]
        high = sum(e <= r["abs_error"] + 1e-9 for e in errors) + r["allowed_rank_error"]
        assert r["n"] == len(errors) and low <= r["p"] * r["n"] <= high
    drawn = forecasting.forecast_scatter(spark, small_dir, n=100)
    other = forecasting.forecast_scatter(spark, small_dir, n=100, seed=1)
    assert drawn.count() == 100 and drawn.exceptAll(other).count() > 50
