"""Model training, scoring and diagnostics reports, one function per report taking (spark, data_dir).

Fits run on Spark over the feature table, boosted trees by `operators/boosting.py`
and others by MLlib; intervals come from pinball-loss boosting or calibration residuals measured on rows the model
was not fitted on.
"""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import add_holiday_flags, dow
from stormpanel.functions.weather import production_flags, serving_class_columns, severity_score
from stormpanel.operators import evaluate, forecast, ml, profiles, quality
from stormpanel.operators.boosting import BoostSettings, QuantileTrees, fit_quantile_trees, permutation_errors
from stormpanel.operators.effects import one_row_join
from stormpanel.operators.dataset import build_dataset
from stormpanel.operators.layout import join_requests
from stormpanel.plans import features_table as ft
from stormpanel.plans.serving import distinct_requests
from stormpanel.plans.study import Study
from stormpanel.sources.tables import write_table
from stormpanel.storage import run_dir, write_text

KEY = ["store_id", "invoice_date"]
# Years whose holidays the models know: those of the facts, and the days ahead that requests ask for.
MODEL_YEARS = (2018, 2024)
NEXT_DAY_REQUIRED = ["oc_lag1", "oc_lag7", "oc_lag28", "tavg"]


def _materialize(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write a table under the shared folder and read it back, cutting the lineage before iterative fits."""
    path = os.path.join(run_dir(spark, job), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _ready(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _label(df: DataFrame, target: str) -> DataFrame:
    return df.withColumn("label", F.col(target).cast("double"))


def _mae(df: DataFrame, y: str, p: str) -> float:
    return df.agg(F.avg(F.abs(F.col(y) - F.col(p)))).collect()[0][0]


# -- linear, forest and boosted models on the prototype split ------------------------------

PROTOTYPE_FEATURES = ft.CALENDAR + ft.WEATHER + ["oc_lag1", "oc_lag7", "oc_roll7", "oc_roll28", "baseline",
                                                  "market_id_code", "region_id_code", "bays"]


def _prototype_split(s: Study, train_before: str = "2022-01-01", score_year: int = 2022):
    table = ft.feature_table(s, "2021-12-31")
    rows = _ready(table, ["oc_count", "oc_lag1", "oc_lag7"])
    d = F.col("invoice_date")
    return rows.filter(d < F.lit(train_before).cast("date")), rows.filter(F.year("invoice_date") == score_year)


def ridge_model(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (penalty 1, unscaled inputs) on calendar, weather and lag features; 2022 scored."""
    s = Study(spark, data_dir)
    train, score = _prototype_split(s)
    train = _materialize(spark, _label(train, "oc_count"), "ridge_model", "train")
    med = ml.fit_medians(train, PROTOTYPE_FEATURES)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("label").alias("sd")).collect()[0]
    model = ml.ridge(alpha, stats["n"], y_std=stats["sd"] or 1.0).fit(ml.vectorize(train, PROTOTYPE_FEATURES, med))
    out = model.transform(ml.vectorize(score, PROTOTYPE_FEATURES, med))
    return out.select(*KEY, F.col("oc_count").alias("actual"), "pred")


def forest_model(spark: SparkSession, data_dir: str, trees: int = 400) -> DataFrame:
    """Random forest of 400 trees, at least 2 rows per leaf; predictions stay within the training range."""
    s = Study(spark, data_dir)
    train, score = _prototype_split(s)
    train = _materialize(spark, _label(train, "oc_count"), "forest_model", "train")
    med = ml.fit_medians(train, PROTOTYPE_FEATURES)
    model = ml.forest(trees=trees, min_rows=2, depth=8).fit(ml.vectorize(train, PROTOTYPE_FEATURES, med))
    out = model.transform(ml.vectorize(score, PROTOTYPE_FEATURES, med))
    return out.select(*KEY, F.col("oc_count").alias("actual"), "pred")


# Bucketed-generation inputs: numbers are median-imputed, categories one-hot encoded.
BUCKETED_NUMERIC = ["dow", "month", "day_of_year", "is_weekend", "is_holiday", "tavg", "tmin", "tmax", "prcp", "snow",
                    "wspd", "inv_lag1", "inv_lag7", "oc_lag1", "oc_lag7", "oc_lag14", "fleet_lag1", "fleet_lag7",
                    "oc_roll7", "oc_roll14", "oc_roll28", "bays", "log_bays", "is_peak_day", "capacity_pressure"]
BUCKETED_CATEGORIES = ["rain_bucket", "snow_bucket", "heat_bucket", "cold_bucket", "severity_label", "season"]


def _one_hot(train: DataFrame, cols: list[str]):
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in cols]
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_oh" for c in cols], dropLast=True)
    filled = train.fillna("missing", subset=cols)
    return Pipeline(stages=[*idx, enc]).fit(filled)


def encode_bucketed(train: DataFrame, rows: DataFrame, med: dict, onehot) -> DataFrame:
    """Median-filled numbers plus one-hot categories (unseen values encode as all zeros) in one vector."""
    filled = rows.fillna("missing", subset=BUCKETED_CATEGORIES)
    num = ml.vectorize(filled, BUCKETED_NUMERIC, med, out="_num")
    oh = onehot.transform(num)
    asm = VectorAssembler(inputCols=["_num", *[f"{c}_oh" for c in BUCKETED_CATEGORIES]], outputCol="features")
    return asm.transform(oh)


def feature_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs for 2022 rows: same-day targets and the date dropped, numbers median-filled, categories one-hot."""
    s = Study(spark, data_dir)
    table = ft.feature_table(s, "2021-12-31")
    train = table.filter(F.col("invoice_date") < F.lit("2022-01-01").cast("date"))
    score = table.filter(F.year("invoice_date") == 2022)
    med = ml.fit_medians(train, BUCKETED_NUMERIC)
    onehot = _one_hot(train, BUCKETED_CATEGORIES)
    enc = encode_bucketed(train, score, med, onehot)
    return enc.select(*KEY, vector_to_array("features").alias("features"))


def _boosted_scores(table: DataFrame, target: str = "invoice_count", drop_weather: bool = False,
                    rounds: int = 60) -> tuple[DataFrame, list[str]]:
    """Days of 2022 scored by a model of all days before, and the names of its inputs.

    Numbers are median-filled and categories one-hot encoded; categories unseen in training are all zeros.
    """
    rows = table.filter(F.col(target).isNotNull())
    train = rows.filter(F.col("invoice_date") < F.lit("2022-01-01").cast("date"))
    numeric = [c for c in BUCKETED_NUMERIC if not (drop_weather and c in ft.WEATHER_DERIVED)]
    cats = [c for c in BUCKETED_CATEGORIES if not (drop_weather and c in ("rain_bucket", "snow_bucket", "heat_bucket",
                                                                           "cold_bucket", "severity_label"))]
    med = ml.fit_medians(train, numeric)
    inputs = {f"in_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(med[c])) for c in numeric}
    for c, indexer in zip(cats, _one_hot(train, cats).stages, strict=False):
        inputs |= {f"in_{c}_{k}": (F.coalesce(c, F.lit("missing")) == v).cast("double") for k, v in enumerate(indexer.labels)}

    def encoded(df: DataFrame) -> DataFrame:
        return df.select(*KEY, F.col(target), *(v.alias(k) for k, v in inputs.items()))

    model = ml.boosted(list(inputs), target, 0.05, rounds).fit(encoded(train))
    return model.transform(encoded(rows.filter(F.year("invoice_date") == 2022))), numeric + cats


def _bucketed_table(s: Study, job: str) -> DataFrame:
    """What the bucketed models read of the feature table, written once."""
    table = ft.feature_table(s, "2021-12-31").filter(F.col("invoice_date") < F.lit("2023-01-01").cast("date"))
    return _materialize(s.spark, table.select(*KEY, "invoice_count", "oc_count", *BUCKETED_NUMERIC, *BUCKETED_CATEGORIES), job, "table")


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-loss boosting (rate 0.05) of daily invoices; predictions, metrics and the feature list written."""
    scored, feats = _boosted_scores(_bucketed_table(Study(spark, data_dir), "boosted_model"))
    out = _materialize(spark, scored.select(*KEY, F.col("invoice_count").alias("actual"), "pred"), "boosted_model", "scored")
    folder = run_dir(spark, "boosted_model")
    write_table(out.withColumn("abs_error", F.abs(F.col("actual") - F.col("pred"))),
                os.path.join(folder, "predictions"), "csv")
    write_table(evaluate.regression_metrics(out, by=None), os.path.join(folder, "metrics"), "json")
    _write_json(spark, os.path.join(folder, "features.json"), feats)
    return out


def weather_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the boosted model with and without weather-derived inputs, per target, on the same rows."""
    table, rows = _bucketed_table(Study(spark, data_dir), "weather_ablation"), []
    for target in ("invoice_count", "oc_count"):
        with_w, _ = _boosted_scores(table, target)
        without, _ = _boosted_scores(table, target, drop_weather=True)
        a = with_w.select(*KEY, F.col(target).alias("y"), F.col("pred").alias("p1"))
        b = without.select(*KEY, F.col("pred").alias("p2"))
        j = a.join(b, KEY).agg(F.avg(F.abs(F.col("y") - F.col("p1"))).alias("mae_with"),
                               F.avg(F.abs(F.col("y") - F.col("p2"))).alias("mae_without"))
        rows.append(j.select(F.lit(target).alias("target"), "mae_with", "mae_without",
                             (F.col("mae_without") - F.col("mae_with")).alias("delta")))
    return rows[0].unionByName(rows[1])


def _write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, indent=2, sort_keys=True, default=str))


# -- next-day point and quantile models ------------------------------------------------------

def _next_day_split(s: Study, train_end: str, score_year: int | None):
    table = _ready(ft.feature_table(s, train_end), NEXT_DAY_REQUIRED)
    d = F.col("invoice_date")
    train = table.filter(d <= F.lit(train_end).cast("date")).filter(F.col("oc_count").isNotNull())
    score = table.filter(F.year("invoice_date") == score_year) if score_year else table.filter(~F.col("_train"))
    return train, score


# Trees explain what is left of the store's mean for the weekday.
STORE_START = "coalesce(dow_mean, baseline, oc_roll28, 0.0)"
BOUNDS = {"lower": 0.05, "pred": 0.5, "upper": 0.95}
# The bounds need no more than a few dozen quick rounds; the production point forecast learns slowly.
QUICK = BoostSettings(rate=0.06, patience=10)


def _fit_quantiles(train: DataFrame, features: list[str], train_end: str, quantiles: dict[str, float], start: str = STORE_START,
                   settings: BoostSettings = QUICK, refit: bool = True) -> QuantileTrees:
    """Quantile trees whose number of rounds the last three training months decide; refitted on all days with it."""
    late = F.col("invoice_date") >= F.lit(_months_before(train_end, 3)).cast("date")
    found = fit_quantile_trees(train, features, "oc_count", quantiles, start, validation=late, settings=settings)
    if not refit:
        return found
    rounds = {name: t.rounds for name, t in found.trees.items()}
    return fit_quantile_trees(train, features, "oc_count", quantiles, start, rounds=rounds, settings=settings)


def score_with_bounds(rows: DataFrame, model: QuantileTrees) -> DataFrame:
    """Point and 90% bounds floored at 0, bounds ordered and widened to contain the point."""
    zero, p = F.lit(0.0), F.greatest("pred", F.lit(0.0))
    return model.transform(rows).withColumns({
        "predicted_oc": p,
        "lower_90": F.greatest(zero, F.least("lower", "upper", p)),
        "upper_90": F.greatest(zero, F.greatest("lower", "upper", p)),
    }).drop(*model.trees)


def next_day_model_training(spark: SparkSession, data_dir: str, train_end: str = "2022-12-31",
                            score_year: int = 2023) -> DataFrame:
    """Next-day point and 5%/95% models on history through `train_end`; held-out days scored.

    The bundle is saved, loaded back and used to score again; the two scorings
    must agree. Held-out predictions and a metrics file are written.
    """
    s = Study(spark, data_dir, holiday_years=MODEL_YEARS)
    train, score = _next_day_split(s, train_end, score_year)
    job = "next_day_model_training"
    train = _materialize(spark, train, job, "train")
    score = _materialize(spark, score, job, "score")
    feats = ft.NEXT_DAY_FEATURES
    model = _fit_quantiles(train, feats, train_end, BOUNDS)
    folder = run_dir(spark, job)
    ml.ModelBundle({"next_day": model}, {"next_day": feats}, "oc_count", train_end).save(spark, f"{folder}/bundle")
    loaded = ml.ModelBundle.load(spark, f"{folder}/bundle")
    out = score_with_bounds(score, model) \
        .select(*KEY, F.col("oc_count").alias("actual_oc"), "predicted_oc", "lower_90", "upper_90")
    out = out.withColumns({"abs_error": F.abs(F.col("actual_oc") - F.col("predicted_oc")),
                           "in_range": F.col("actual_oc").between(F.col("lower_90"), F.col("upper_90"))})
    out = _materialize(spark, out, job, "predictions")
    again = score_with_bounds(score, loaded.models["next_day"]).select(*KEY, "predicted_oc", "lower_90", "upper_90")
    if not out.select(*again.columns).exceptAll(again).isEmpty():
        raise RuntimeError("the reloaded bundle scores differently from the fitted models")
    metrics = evaluate.regression_metrics(out.select(F.col("actual_oc").alias("actual"),
                                                     F.col("predicted_oc").alias("pred"), "store_id"), by=None)
    cover = out.agg(F.avg(F.col("in_range").cast("double")).alias("coverage"),
                    F.avg(F.col("upper_90") - F.col("lower_90")).alias("mean_width"))
    write_table(one_row_join(metrics, cover), os.path.join(folder, "metrics"), "json")
    return out


def unseen_year_validation(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2022, 2023)) -> DataFrame:
    """Accuracy of the next-day model in years it has not seen: overall, by month and by severity.

    For each year the model is fitted on all days before it, then scores that year's days with an actual.
    """
    scored = []
    for year in years:
        s = Study(spark, data_dir, holiday_years=MODEL_YEARS)
        train, score = _next_day_split(s, f"{year - 1}-12-31", year)
        train = _materialize(spark, train, "unseen_year_validation", f"train-{year}")
        model = _fit_quantiles(train, ft.NEXT_DAY_FEATURES, f"{year - 1}-12-31", BOUNDS)
        scored.append(score_with_bounds(score.filter(F.col("oc_count").isNotNull()), model).select(
            F.lit(year).alias("test_year"), F.month("invoice_date").alias("month"), "severity",
            F.col("oc_count").cast("double").alias("actual"), F.col("predicted_oc").alias("pred"), "lower_90", "upper_90"))
    rows = _materialize(spark, reduce(DataFrame.unionByName, scored), "unseen_year_validation", "scored")
    return evaluate.accuracy_by_dimension(rows, ["test_year"], ["month", "severity"])


def _months_before(day: str, months: int) -> str:
    import datetime as dt
    d = dt.date.fromisoformat(day)
    y, m = d.year, d.month - months + 1
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1).isoformat()


def _point_model(s: Study, job: str) -> tuple[QuantileTrees, DataFrame]:
    """The production point forecast (absolute loss, rate 0.02) trained through 2021, and the rows of 2022."""
    train, score = _next_day_split(s, "2021-12-31", 2022)
    train = _materialize(s.spark, train, job, "train")
    return _fit_quantiles(train, ft.NEXT_DAY_FEATURES, "2021-12-31", {"pred": 0.5}, settings=BoostSettings(), refit=False), score


def point_model_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute-loss boosting (rate 0.02) trained through 2021, early stopping on its last months; 2022 scored."""
    model, score = _point_model(Study(spark, data_dir), "point_model_l1")
    return model.transform(score).select(*KEY, F.col("oc_count").alias("actual"), F.greatest("pred", F.lit(0.0)).alias("pred"))


def quantile_bounds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinball-loss boosted 5% and 95% models trained through 2021, giving 90% bounds for 2022 days."""
    s = Study(spark, data_dir)
    train, score = _next_day_split(s, "2021-12-31", 2022)
    train = _materialize(spark, train, "quantile_bounds_model", "train")
    model = _fit_quantiles(train, ft.NEXT_DAY_FEATURES, "2021-12-31", {"lower": 0.05, "upper": 0.95})
    return model.transform(score).select(
        *KEY, F.col("oc_count").alias("actual"), F.greatest(F.lit(0.0), F.least("lower", "upper")).alias("lower_90"),
        F.greatest(F.lit(0.0), F.greatest("lower", "upper")).alias("upper_90"))


def model_feature_importance(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """The point model's own importances: each input's share of the loss that its splits save, top 30."""
    model, _ = _point_model(Study(spark, data_dir), "model_feature_importance")
    shares = sorted(model.importances("pred").items(), key=lambda x: (-x[1], x[0]))[:top]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(shares)], "rank int, feature string, importance double")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5, seed: int = 7) -> DataFrame:
    """MAE rise when each input is shuffled across validation rows: mean and std over repeats, plus group sums."""
    model, valid = _point_model(Study(spark, data_dir), "permutation_importance")
    errors = _materialize(spark, permutation_errors(valid, model, "pred", "oc_count", repeats, seed),
                          "permutation_importance", "errors")
    base = errors.filter("feature IS NULL").select(F.col("mae").alias("_base"))
    rise = F.col("mae") - F.col("_base")
    out = one_row_join(errors.filter("feature IS NOT NULL"), base).groupBy("feature").agg(
        F.avg(rise).alias("mae_increase_mean"), F.stddev_samp(rise).alias("mae_increase_std"))
    weather = F.col("feature").isin(sorted(ft.WEATHER_DERIVED))
    out = out.withColumn("group", F.when(weather, "weather").otherwise("other"))
    sums = out.groupBy("group").agg(F.sum("mae_increase_mean").alias("group_total"))
    return out.join(sums, "group").select("feature", "group", "mae_increase_mean", "mae_increase_std", "group_total")


# -- hierarchical run ------------------------------------------------------------------------------

def hierarchical_training_run(spark: SparkSession, data_dir: str, rounds: int = 60) -> DataFrame:
    """Invoice, non-fleet and fleet models reconciled into a consistent hierarchy with residual 95% intervals.

    Models fitted without the last quarter of 2021 calibrate the residual
    intervals per severity label on it; models refitted on all days before
    2022 predict. 2022 days with all three counts are validated. Predictions,
    metrics JSON, the feature list and the refitted models are written.
    """
    s = Study(spark, data_dir)
    table = ft.feature_table(s, "2021-12-31").withColumn("non_fleet", F.col("oc_count") - F.col("fleet_oc_count"))
    facts = table.filter(F.col("invoice_date").isNotNull())
    train_all, valid, _ = quality.time_split(facts, "2022-01-01")
    valid = valid.filter(F.year("invoice_date") == 2022).filter(
        F.col("oc_count").isNotNull() & F.col("invoice_count").isNotNull() & F.col("fleet_oc_count").isNotNull())
    cal_from = F.lit("2021-10-01").cast("date")
    job = "hierarchical_training_run"
    feats = ft.NEXT_DAY_FEATURES
    train = _materialize(spark, train_all.select(
        *dict.fromkeys([*KEY, "invoice_count", "non_fleet", "fleet_oc_count", "oc_count", "severity_label", *feats])),
        job, "train")

    def fit(rows: DataFrame) -> dict[str, QuantileTrees]:
        targets = {"invoice": "invoice_count", "non_fleet": "non_fleet", "fleet": "fleet_oc_count"}
        return {name: ml.boosted(feats, target, 0.1, rounds).fit(rows) for name, target in targets.items()}

    def predict(rows: DataFrame, models: dict[str, QuantileTrees]) -> DataFrame:
        for name, m in models.items():
            rows = m.transform(rows).withColumnRenamed("pred", f"raw_{name}")
        return forecast.reconcile(rows)

    d = F.col("invoice_date")
    cal = predict(train.filter((d >= cal_from) & F.col("oc_count").isNotNull()), fit(train.filter(d < cal_from))) \
        .select(F.col("oc_count").alias("actual"), F.col("pred_oc_total").alias("pred"), "severity_label")
    models = fit(train)
    val = predict(valid, models).withColumn("actual", F.col("oc_count")).withColumn("pred", F.col("pred_oc_total"))
    val = forecast.residual_intervals(cal, val, min_rows=200)
    out = val.select(*KEY, "invoice_count", "oc_count", "fleet_oc_count", "pred_invoice", "pred_oc_total",
                     "pred_fleet_oc", "pred_non_fleet_oc", F.col("lower").alias("oc_lower_95"),
                     F.col("upper").alias("oc_upper_95"))
    out = _materialize(spark, out, job, "predictions")
    folder = run_dir(spark, job)
    for name, m in models.items():
        m.save(spark, os.path.join(folder, "models", name))
    metrics = evaluate.regression_metrics(out.select(F.col("oc_count").alias("actual"),
                                                     F.col("pred_oc_total").alias("pred")), by=None)
    write_table(metrics, os.path.join(folder, "metrics"), "json")
    _write_json(spark, os.path.join(folder, "features.json"), feats)
    return out


# -- forward (lag-free) model ------------------------------------------------------------------------

FORWARD_START = "coalesce(dow_mean, baseline, global_mean)"


class ForwardModel:
    """The lag-free forward model: a store × weekday training mean plus boosted deviations, with 90% bounds.

    Trees learn how the calendar, weather and store profile move demand away
    from the store's weekday mean; stores without one start from the mean of all.
    """

    def __init__(self, trees: QuantileTrees, global_mean: float):
        self.trees, self.global_mean = trees, global_mean

    def score(self, rows: DataFrame) -> DataFrame:
        """predicted_oc, lower_90, upper_90 (floored at 0, ordered, containing the point) for feature rows."""
        return score_with_bounds(rows.withColumn("global_mean", F.lit(self.global_mean)), self.trees).drop("global_mean")


def _forward_bundle(s: Study, train_end: str) -> tuple[ForwardModel, DataFrame]:
    table = ft.feature_table(s, train_end)
    train = _ready(table, ["oc_count", "tavg"]).filter(F.col("invoice_date") <= F.lit(train_end).cast("date"))
    train = _materialize(s.spark, train.select("oc_count", "invoice_date", *ft.FORWARD_FEATURES), "forward_model",
                         "train")
    global_mean = float(train.agg(F.avg("oc_count")).collect()[0][0] or 0.0)
    trees = _fit_quantiles(train.withColumn("global_mean", F.lit(global_mean)), ft.FORWARD_FEATURES, train_end, BOUNDS,
                           FORWARD_START)
    return ForwardModel(trees, global_mean), table


def forward_rows(s: Study, days: DataFrame, train_end: str) -> DataFrame:
    """Forward-model inputs for requested days (request_id, store_id, invoice_date, weather): flags, calendar, store profiles."""
    d = days.withColumns(production_flags())
    d = d.withColumn("severity", severity_score())
    return ft.add_store_day_features(d, ft.store_features(s, train_end), ft.store_static(s, ft._day_after(train_end)),
                                     s.holidays, row_id="request_id").withColumn("typical_oc", F.col("baseline"))


def _requested_days(s: Study, endpoints: list[str]) -> DataFrame:
    """A row for each day that a request asks for: its place in the supplied weather, and that weather or NULLs.

    Requests without any weather ask for their start date. NaN counts as NULL.
    """
    number = lambda c: F.nanvl(F.col(f"w.{c}"), F.lit(None).cast("double")).alias(c)
    req = distinct_requests(s.raw("forecast_requests")).filter(F.col("endpoint").isin(endpoints))
    days = req.select("request_id", "store_id", "received_at", "start_date", F.posexplode_outer("weather").alias("pos", "w"))
    pos = F.coalesce("pos", F.lit(0))
    return days.select("request_id", "store_id", "received_at", pos.alias("pos"), F.date_add("start_date", pos).alias("invoice_date"),
                       *map(number, ("tavg", "tmin", "tmax", "prcp", "snow", "wspd")))


def _score_requested(s: Study, model: ForwardModel, days: DataFrame, train_end: str) -> DataFrame:
    """Whole-number forecast, 90% bounds and weather class of requested days that have a temperature."""
    tavg = F.col("tavg")
    days = days.filter(tavg.isNotNull()).withColumns({
        "tmin": F.coalesce("tmin", tavg - 5), "tmax": F.coalesce("tmax", tavg + 5),
        **{c: F.coalesce(c, F.lit(0.0)) for c in ("prcp", "snow", "wspd")}})
    cls = serving_class_columns()
    days = days.withColumns({"weather_class": cls["weather_class"], "serving_severity": cls["severity"]})
    scored, p = model.score(forward_rows(s, days, train_end)), F.bround("predicted_oc", 0)
    return scored.select("request_id", "pos", "store_id", F.col("invoice_date").alias("forecast_date"),
                         p.cast("bigint").alias("predicted_oc"), F.least(F.floor("lower_90"), p).cast("bigint").alias("lower_90"),
                         F.greatest(F.ceil("upper_90"), p).cast("bigint").alias("upper_90"), "weather_class",
                         F.col("serving_severity").alias("severity"))


def seven_day_model_forecast(spark: SparkSession, data_dir: str, train_end: str = "2022-12-31") -> DataFrame:
    """Score every 7-day request's supplied days independently through the lag-free forward model."""
    s = Study(spark, data_dir, holiday_years=MODEL_YEARS)
    model, _ = _forward_bundle(s, train_end)
    days = _requested_days(s, ["predict_7days"]).filter("invoice_date IS NOT NULL")
    days = join_requests(days, s.stores.select("store_id").distinct(), "store_id", "left_semi")
    return _score_requested(s, model, days, train_end).drop("pos") \
        .select("request_id", "forecast_date", "store_id", "predicted_oc", "lower_90", "upper_90", "weather_class", "severity")


def week_backtest(spark: SparkSession, data_dir: str, start: str = "2022-03-01", end: str = "2022-11-30") -> DataFrame:
    """From each store's first complete Monday-to-Sunday week in the window, score seven days on observed weather."""
    s = Study(spark, data_dir, holiday_years=MODEL_YEARS)
    model, table = _forward_bundle(s, "2021-12-31")
    d = F.col("invoice_date")
    win = table.filter(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    have = win.select("store_id", "invoice_date")
    mondays = have.filter(F.weekday("invoice_date") == 0)
    week = mondays.select("store_id", F.col("invoice_date").alias("monday"),
                          F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_offset"))
    week = week.withColumn("invoice_date", F.date_add("monday", F.col("day_offset")))
    complete = week.join(have, ["store_id", "invoice_date"], "inner").groupBy("store_id", "monday") \
        .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 7) \
        .groupBy("store_id").agg(F.min("monday").alias("monday"))
    days = week.join(complete, ["store_id", "monday"], "inner").select("store_id", "invoice_date", "day_offset")
    rows = table.join(days, ["store_id", "invoice_date"], "inner").filter(F.col("oc_count").isNotNull())
    scored = model.score(rows)
    err = F.abs(F.col("oc_count") - F.col("predicted_oc"))
    g = scored.groupBy(F.col("day_offset").cast("int").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"), F.avg((err <= 7).cast("double")).alias("share_within_7"))
    allr = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mae"),
                      F.avg((err <= 7).cast("double")).alias("share_within_7")) \
        .select(F.lit(None).cast("int").alias("day_offset"), "n", "mae", "share_within_7")
    return g.unionByName(allr)


def forecast_request_resolution(spark: SparkSession, data_dir: str, train_end: str = "2022-12-31",
                                first_day: str = "2022-01-01") -> DataFrame:
    """Answer each requested day: the prediction served before the request if there is one, else the scored weather.

    The newest prediction of the store and day that was served no later than the request counts. Requests for unknown
    stores, without a start date, for days before `first_day`, or with neither prediction nor weather get a status only.
    """
    s = Study(spark, data_dir, holiday_years=MODEL_YEARS)
    known = s.stores.select("store_id", F.lit(True).alias("known")).distinct()
    days = join_requests(_requested_days(s, ["predict_7days", "weather_impact"]), known, "store_id")
    number = lambda c, name: F.nanvl(F.col(c), F.lit(None).cast("double")).alias(name)
    served = s.raw("served_predictions").dropDuplicates(["prediction_id"]).select(
        "store_id", F.col("forecast_date").alias("invoice_date"), "served_at", "prediction_id", number("pred_oc", "stored"),
        number("oc_lower_95", "stored_lower"), number("oc_upper_95", "stored_upper")).filter("stored IS NOT NULL")
    # Of predictions served at one moment, all but the last are replaced at once.
    newer = F.lead("served_at").over(Window.partitionBy("store_id", "invoice_date").orderBy("served_at", "prediction_id"))
    served = served.withColumn("until", newer).drop("prediction_id")
    held = (F.col("received_at") >= F.col("served_at")) & (F.col("until").isNull() | (F.col("received_at") < F.col("until")))
    days = join_requests(days, served, ["store_id", "invoice_date"], within=held)
    status = (F.when(F.col("known").isNull(), "unknown_store").when(F.col("invoice_date").isNull(), "no_date")
              .when(F.col("invoice_date") < F.lit(first_day).cast("date"), "too_early").when(F.col("stored").isNotNull(), "stored")
              .when(F.col("tavg").isNotNull(), "scored").otherwise("no_weather"))
    days = _materialize(spark, days.withColumn("status", status), "forecast_request_resolution", "days")
    model, _ = _forward_bundle(s, train_end)
    scored = _score_requested(s, model, days.filter("status = 'scored'"), train_end) \
        .select("request_id", "pos", "predicted_oc", "lower_90", "upper_90")
    stored = F.col("status") == "stored"
    pick = lambda a, b: F.when(stored, F.col(a)).otherwise(F.col(b).cast("double"))
    return days.join(scored, ["request_id", "pos"], "left").select(
        "request_id", "pos", "store_id", F.col("invoice_date").alias("forecast_date"), "status",
        pick("stored", "predicted_oc").alias("predicted_oc"), pick("stored_lower", "lower_90").alias("lower"),
        pick("stored_upper", "upper_90").alias("upper"))


# -- tables for training and serving ----------------------------------------------------------------

def feature_table_build(spark: SparkSession, data_dir: str, train_end: str = "2022-12-31") -> DataFrame:
    """The production feature table, written once partitioned by year and read back for training."""
    s = Study(spark, data_dir)
    t = ft.feature_table(s, train_end)
    cols = [*KEY, "oc_count", "invoice_count", "fleet_oc_count", *ft.NEXT_DAY_FEATURES,
            *[c for c in ft.FORWARD_FEATURES if c not in ft.NEXT_DAY_FEATURES]]
    out = t.select(*dict.fromkeys(cols)).withColumn("year", F.year("invoice_date"))
    path = os.path.join(run_dir(spark, "feature_table_build"), "features")
    out.write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path)


def serving_table_build(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """The serving table: the latest year's panel with plain store × weekday medians and re-based profiles."""
    s = Study(spark, data_dir)
    panel = s.panel.filter(F.year("invoice_date") == year)
    med = panel.filter(F.col("oc_count").isNotNull()).groupBy("store_id", dow("invoice_date").alias("dow")) \
        .agg(F.median("oc_count").alias("dow_median"))
    peers = profiles.peer_demand(s.panel, year=year).select("store_id", "store_mean", "vs_area", "vs_market",
                                                            "fleet_dependency")
    weights = {**profiles.SENSITIVITY_YEAR_WEIGHTS, year: 1.0}
    sens = profiles.weather_sensitivity(s.panel, weights)
    vol = profiles.volatility_growth(s.facts, base_year=year, prior_year=year - 2).select("store_id", "dow",
                                                                                        "volatility")
    out = (panel.withColumn("dow", dow("invoice_date")).join(med, ["store_id", "dow"], "left")
           .join(vol, ["store_id", "dow"], "left").join(peers, "store_id", "left").join(sens, "store_id", "left"))
    cols = [*KEY, "oc_count", "invoice_count", "fleet_oc_count", "store_city", "store_state", "market_id",
            "region_id", "bay_count", "tavg", "tmin", "tmax", "prcp", "snow", "wspd", "severity", "dow", "dow_median",
            "volatility", "store_mean", "vs_area", "vs_market", "fleet_dependency", "rain_sensitivity",
            "snow_sensitivity"]
    path = os.path.join(run_dir(spark, "serving_table_build"), "serving_table")
    out.select(*cols).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DATASET_FEATURES = ["dow", "month", "is_weekend", "is_holiday", "tavg", "tmin", "tmax", "rain_mm", "snow_cm", "wspd", "heavy_rain",
                    "heavy_snow", "freezing", "bay_count_log", "market_id", "oc_count_lag_1", "oc_count_lag_7", "oc_count_rollmean_7",
                    "oc_count_rollmean_28", "rain_mm_lag_1", "snow_cm_rollmean_3"]


def dataset_export(spark: SparkSession, data_dir: str, feature_names: list[str] | None = None, cutoff: str = "2022-01-01",
                   fmt: str = "parquet", n_stores: int | None = None, selectors: dict | None = None) -> DataFrame:
    """Export merged, training, validation and weather-only views of a dataset; returns what was written.

    Feature names may be any panel or store column, or a lag or trailing mean such as `tavg_lag_3`
    (see `operators/dataset.py`); `selectors` and `n_stores` choose the stores.
    """
    s = Study(spark, data_dir)
    names = feature_names or DATASET_FEATURES
    flagged = add_holiday_flags(s.panel, s.holidays)
    merged = _materialize(spark, build_dataset(flagged, names, n_stores, selectors), "dataset_export", "merged_source")
    weather = s.weather.join(merged.select(*KEY), KEY, "left_semi")
    folder, day = run_dir(spark, "dataset_export"), F.col("invoice_date")
    before = day < F.lit(cutoff).cast("date")
    views = {"merged": merged, "train": merged.filter(before), "valid": merged.filter(~before),
             "weather_only": weather.select(*KEY, "tavg", "tmin", "tmax", "prcp", "snow", "wspd")}
    rows = []
    for view, df in views.items():
        path = os.path.join(folder, f"{view}.{fmt}")
        write_table(df, path, fmt)
        back = spark.read.format(fmt).options(**({"header": "true"} if fmt == "csv" else {})).load(path)
        rows.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(view).alias("view"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "n_rows"))
    _write_json(spark, os.path.join(folder, "columns.json"), {"features": names, "cutoff": cutoff})
    return reduce(DataFrame.unionByName, rows)
