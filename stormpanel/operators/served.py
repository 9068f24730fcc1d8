"""The log of served predictions: its rules, and the predictions' accuracy once facts land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREDICTIONS = ["pred_invoice", "pred_oc", "pred_fleet_oc", "pred_non_fleet_oc"]
BOUNDS = ["oc_lower_95", "oc_upper_95"]
REPEATED = "repeated_row"


def without_nan(log: DataFrame) -> DataFrame:
    """The log with NaN predictions and bounds as NULL."""
    return log.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in PREDICTIONS + BOUNDS})


def prediction_rules() -> dict[str, Column]:
    """What breaks each rule of a single prediction; a comparison with NULL breaks none."""
    def any_of(columns: list[str], broken) -> Column:
        return F.exists(F.array(*columns), broken)

    tiny = 1e-6
    return {
        "missing_value": any_of(PREDICTIONS + BOUNDS, lambda x: x.isNull()),
        "negative_prediction": any_of(PREDICTIONS, lambda x: x.isNotNull() & (x < -tiny)),
        "negative_bound": any_of(BOUNDS, lambda x: x.isNotNull() & (x < 0)),
        "bounds_crossed": F.col("oc_lower_95") > F.col("oc_upper_95"),
        "oc_above_invoices": F.col("pred_oc") > F.col("pred_invoice") + tiny,
        "fleet_above_oc": F.col("pred_fleet_oc") > F.col("pred_oc") + tiny,
        "parts_off_total": F.abs(F.col("pred_fleet_oc") + F.col("pred_non_fleet_oc") - F.col("pred_oc")) > 1e-3,
    }


def offending_predictions(log: DataFrame) -> DataFrame:
    """Each prediction that breaks a rule once, with its number of log rows (copies) and the rules it breaks."""
    fields = [c for c in log.columns if c != "prediction_id"]
    once = without_nan(log).groupBy("prediction_id").agg(F.max(F.struct(*fields)).alias("_p"), F.count(F.lit(1)).alias("copies")) \
        .select("prediction_id", "_p.*", "copies")
    rules = {REPEATED: F.col("copies") > 1, **prediction_rules()}
    broken = F.array_compact(F.array(*[F.when(x, F.lit(name)) for name, x in rules.items()]))
    return once.withColumn("broken_rules", broken).filter(F.size("broken_rules") > 0)


def count_violations(offending: DataFrame) -> DataFrame:
    """Violations per rule, every rule present; a repeated prediction counts once for each surplus row."""
    names = F.array(*[F.lit(name) for name in (REPEATED, *prediction_rules())])
    rules = offending.sparkSession.range(1).select(F.explode(names).alias("rule"))
    found = offending.select("copies", F.explode("broken_rules").alias("rule")).groupBy("rule").agg(
        F.sum(F.when(F.col("rule") == REPEATED, F.col("copies") - 1).otherwise(1)).alias("_n"))
    return rules.join(found, "rule", "left").select("rule", F.coalesce("_n", F.lit(0)).cast("bigint").alias("violations"))


def weekly_drift(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Error and interval coverage per store and week of the last prediction served before each day began.

    Repeated log rows change nothing. The latest prediction of a day is a grouped maximum, combined before the
    shuffle, so a store that is served on demand costs no more than its days.
    """
    fields = ["served_at", "prediction_id", "pred_oc", *BOUNDS]
    in_time = F.col("served_at") < F.col("forecast_date").cast("timestamp_ntz")
    last = without_nan(log).filter(F.col("pred_oc").isNotNull() & in_time).groupBy("store_id", "forecast_date") \
        .agg(F.max(F.struct(*fields)).alias("_p")).select("store_id", "forecast_date", "_p.*")
    known = facts.filter(F.col("oc_count").isNotNull()).select("store_id", F.col("invoice_date").alias("forecast_date"), "oc_count")
    error, oc = F.col("pred_oc") - F.col("oc_count"), F.col("oc_count")
    covered = (oc >= F.col("oc_lower_95")) & (oc <= F.col("oc_upper_95"))
    both = F.col("oc_lower_95").isNotNull() & F.col("oc_upper_95").isNotNull()
    week = F.date_trunc("week", "forecast_date").cast("date")
    return last.join(known, ["store_id", "forecast_date"], "left").groupBy("store_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_predicted"), F.count("oc_count").alias("n_scored"), F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"), F.avg(F.when(both, covered.cast("double"))).alias("coverage"))
