"""Model-free forecasts and their evaluation reports, one function per report taking (spark, data_dir).

The weekday-mean forecast is the stand-in that interval, reconciliation and
evaluation reports are fed with, so each of them can be checked exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormpanel.functions.calendar import dow
from stormpanel.operators import evaluate, features, forecast, quality
from stormpanel.operators.effects import one_row_join
from stormpanel.operators.ml import category_code_table
from stormpanel.plans.study import Study
from stormpanel.storage import cut_lineage, run_dir
from stormpanel.sources.tables import write_table

KEY = ["store_id", "invoice_date"]


def _seasonal_rows(s: Study) -> DataFrame:
    return s.seasonal().select(*KEY, F.col("oc_count").alias("actual"), "pred")


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 store-days predicted by the store's pre-2022 weekday mean (store, then global fallback)."""
    return _seasonal_rows(Study(spark, data_dir))


def _log_additive(s: Study, train_before: str = "2022-01-01", score_year: int = 2022,
                  approx: bool = False) -> tuple[DataFrame, DataFrame]:
    rows = features.add_rolling(s.bucketed, windows={7: 3, 28: 14})
    d = F.col("invoice_date")
    train = rows.filter(d < F.lit(train_before).cast("date"))
    score = rows.filter(F.year("invoice_date") == score_year)
    both = train.withColumn("_side", F.lit("train")).unionByName(score.withColumn("_side", F.lit("score")))
    m1 = forecast.seasonal_baseline(train, both, "oc_count", "m1")
    m1 = m1.withColumn("base", forecast.momentum_base())
    effects = cut_lineage(forecast.fit_bucket_effects(m1.filter(F.col("_side") == "train"), approx=approx))
    scored = forecast.apply_bucket_effects(m1.filter(F.col("_side") == "score"), effects)
    return scored.select(*KEY, F.col("oc_count").alias("actual"), "base", "pred"), effects


def log_additive_forecast(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Weekday mean × momentum × learned bucket effects; the fitted effects are written as a small table.

    `approx` takes the bucket-effect medians from a bounded sketch, for panels too large for exact medians.
    """
    s = Study(spark, data_dir)
    scored, effects = _log_additive(s, approx=approx)
    write_table(effects.coalesce(1), os.path.join(run_dir(spark, "log_additive_forecast"), "bucket_effects"), "json")
    return scored


def _intervals(s: Study, approx: bool = False) -> DataFrame:
    """Weekday-mean forecast fitted before 2021, calibrated on 2021 residuals, scored on 2022."""
    labels = s.bucketed.select(*KEY, "severity_label")
    fit_before = F.col("invoice_date") < F.lit("2021-01-01").cast("date")
    train = s.facts.filter(fit_before)
    cal_score = s.facts.filter(F.year("invoice_date").isin(2021, 2022))
    pred = forecast.seasonal_baseline(train, cal_score).join(labels, KEY, "left")
    pred = pred.select(*KEY, "severity_label", F.col("oc_count").alias("actual"), "pred")
    cal = pred.filter(F.year("invoice_date") == 2021)
    score = pred.filter(F.year("invoice_date") == 2022)
    return forecast.residual_intervals(cal, score, approx=approx)


def residual_intervals(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """2022 bounds from 2021 residual percentiles of a weekday-mean forecast, per bucketed severity label.

    `approx` takes the residual percentiles from a bounded sketch, for calibration sets too large for exact ones.
    """
    return _intervals(Study(spark, data_dir), approx).select(*KEY, "severity_label", "pred", "lower", "upper")


def risk_widened_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual-interval bounds widened on calendar-risky days, with a warning and % against the weekday baseline."""
    s = Study(spark, data_dir)
    rows = s.with_calendar_risk(_intervals(s)).withColumnRenamed("p_abnormal", "risk")
    rows = rows.withColumn("dow", dow("invoice_date")).join(s.baselines.select("store_id", "dow", "baseline"),
                                                            ["store_id", "dow"], "left")
    out = forecast.widen_for_risk(rows)
    return out.select(*KEY, "pred", "lower", "upper", "warning", "pct_vs_baseline")


def hierarchy_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-mean forecasts of invoices, non-fleet and fleet made consistent."""
    s = Study(spark, data_dir)
    f = s.facts.withColumn("non_fleet", F.col("oc_count") - F.col("fleet_oc_count"))
    d = F.col("invoice_date")
    train = f.filter(d < F.lit("2022-01-01").cast("date"))
    score = f.filter(F.year("invoice_date") == 2022)
    p = forecast.seasonal_baseline(train, score, "invoice_count", "raw_invoice")
    p = forecast.seasonal_baseline(train, p, "non_fleet", "raw_non_fleet")
    p = forecast.seasonal_baseline(train, p, "fleet_oc_count", "raw_fleet")
    out = forecast.reconcile(p)
    return out.select(*KEY, "pred_invoice", "pred_oc_total", "pred_fleet_oc", "pred_non_fleet_oc")


def severity_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval forecast quality per severity label and its gap to normal-weather days."""
    s = Study(spark, data_dir)
    rows = _intervals(s).filter(F.col("actual").isNotNull())
    agg = rows.groupBy("severity_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"), F.avg(F.col("actual").cast("double")).alias("mean_actual"),
        F.avg("pred").alias("mean_pred"), F.avg("lower").alias("mean_lower"), F.avg("upper").alias("mean_upper"),
        F.avg(F.col("actual") - F.col("pred")).alias("mean_residual"),
        F.avg(F.abs(F.col("actual") - F.col("pred"))).alias("mae"))
    normal = agg.filter(F.col("severity_label") == "sev_normal").select(F.col("mae").alias("_n"))
    out = one_row_join(agg, normal, "left")
    gap = F.col("mae") - F.col("_n")
    return out.select("severity_label", "n_days", "mean_actual", "mean_pred", "mean_lower", "mean_upper",
                      "mean_residual", "mae", gap.alias("mae_gap"),
                      F.try_divide(100.0 * gap, F.nullif(F.col("_n"), F.lit(0.0))).alias("mae_gap_pct"))


def regression_metrics(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """Error metrics of the weekday-mean forecast overall and per store."""
    return evaluate.regression_metrics(_seasonal_rows(Study(spark, data_dir)), approx=approx)


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, width and MAE of the residual intervals overall and on six weather scopes."""
    s = Study(spark, data_dir)
    flags = s.panel.select(*KEY, "severity", "has_heavy_rain", "has_snow", "is_freezing", "has_high_wind")
    rows = _intervals(s).filter(F.col("actual").isNotNull()).join(flags, KEY, "inner")
    return evaluate.interval_metrics(rows)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the weekday-mean forecast by store, month, weekday, severity and calendar risk."""
    s = Study(spark, data_dir)
    rows = _seasonal_rows(s).filter(F.col("actual").isNotNull())
    rows = rows.join(s.panel.select(*KEY, "severity"), KEY, "left")
    rows = s.with_calendar_risk(rows)
    dims = {"store": F.col("store_id"), "month": F.month("invoice_date"), "dow": dow("invoice_date"),
            "severity": F.col("severity"), "risk": F.when(F.col("p_abnormal") < 0.3, "low").otherwise("high")}
    return evaluate.error_breakdown(rows, dims)


def volume_quartile_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the weekday-mean forecast by store-size quartile."""
    return evaluate.volume_quartile_errors(_seasonal_rows(Study(spark, data_dir)))


def bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over- versus under-prediction counts and sizes, with the worst month and store."""
    return evaluate.bias_summary(_seasonal_rows(Study(spark, data_dir)))


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-mean and log-additive forecasts of the same store-days side by side, with per-row gain."""
    s = Study(spark, data_dir)
    b, _ = _log_additive(s)
    return evaluate.compare_forecasts(_seasonal_rows(s), b)


def forecast_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the weekday-mean and log-additive forecasts side by side on exactly the same store-days."""
    return evaluate.forecast_scoreboard(forecast_comparison(spark, data_dir), ("seasonal", "log_additive"))


def volume_bin_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the weekday-mean forecast on quiet and busy days."""
    return evaluate.volume_bin_errors(_seasonal_rows(Study(spark, data_dir)))


def target_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnostic summary of the weekday-mean forecasts of invoices and of oil changes."""
    s = Study(spark, data_dir)
    invoices, oil_changes = (
        evaluate.target_diagnostics(s.seasonal(target=t).select(*KEY, F.col(t).alias("actual"), "pred"))
        .select(F.lit(t).alias("target"), "*") for t in ("invoice_count", "oc_count"))
    return invoices.unionByName(oil_changes)


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of absolute forecast error in 50 equal-width bins."""
    return evaluate.error_histogram(_seasonal_rows(Study(spark, data_dir)), bins=50)


def worst_misses(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The largest misses of the weekday-mean forecast, ranked."""
    rows = _seasonal_rows(Study(spark, data_dir)).filter(F.col("actual").isNotNull())
    rows = rows.withColumn("abs_error", F.abs(F.col("actual") - F.col("pred")))
    top = evaluate.top_k(rows, [F.desc("abs_error"), F.col("store_id"), F.col("invoice_date")], k)
    return top.select("rank", *KEY, "actual", "pred", "abs_error")


CATEGORY_COLUMNS = ["store_id", "market_id", "region_id", "area_id", "time_zone_code"]


def category_codes(spark: SparkSession, data_dir: str, train_before: str = "2022-01-01") -> DataFrame:
    """Codes in string sort order over training stores; NULL and unseen values share the next code."""
    s = Study(spark, data_dir)
    trained = s.stores.join(s.raw("store_daily").filter(F.col("invoice_date") < F.lit(train_before).cast("date"))
                            .select("store_id").distinct(), "store_id", "left_semi")
    return category_code_table(trained, s.stores, CATEGORY_COLUMNS)


def approx_error_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Overall error percentiles of the weekday-mean forecast from a sketch of bounded size, with the allowed rank error.

    The sketch combines over tasks and misses a rank by n / accuracy at most, well inside the stated 0.1 % of all errors.
    """
    rows = _seasonal_rows(Study(spark, data_dir)).filter(F.col("actual").isNotNull())
    levels = [0.5, 0.9, 0.95]
    found = rows.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(F.abs(F.col("actual") - F.col("pred")), levels, accuracy).alias("e"))
    return found.select("n", F.explode(F.arrays_zip(F.array(*map(F.lit, levels)).alias("p"), F.col("e"))).alias("x")).select(
        "x.p", "n", F.greatest(F.lit(1.0), 0.001 * F.col("n")).alias("allowed_rank_error"), F.col("x.e").alias("abs_error"))


def forecast_scatter(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded sample of store-days of the weekday-mean forecast, without the busiest one percent."""
    rows = cut_lineage(_seasonal_rows(Study(spark, data_dir)).filter(F.col("actual").isNotNull()))
    top = evaluate.exact_quantiles(rows, "actual", [0.99])[0]
    return quality.sample_rows(rows.filter(F.col("actual") <= F.lit(top)), n, KEY, seed)
