"""Model-free forecasts, intervals, reconciliation and the serving-style impact forecasts.

Fitted quantities (weekday means, bucket effects, residual percentiles) are
grouped aggregates joined back to the rows they score, so training and
scoring share one code path and nothing panel-sized reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import dow
from stormpanel.functions.stats import quantile
from stormpanel.operators.effects import one_row_join
from stormpanel.operators.evaluate import grouped_quantiles
from stormpanel.operators.layout import join_requests


def seasonal_baseline(train: DataFrame, score: DataFrame, target: str = "oc_count", out: str = "pred") -> DataFrame:
    """Predict each score row by its store's training mean for the weekday.

    Falls back to the store's training mean, then the global training mean.
    Training rows with a NULL target are ignored.
    """
    t = train.filter(F.col(target).isNotNull()).withColumn("_dow", dow("invoice_date"))
    y = F.col(target).cast("double")
    by_dow = t.groupBy("store_id", "_dow").agg(F.avg(y).alias("_m_dow"))
    by_store = t.groupBy("store_id").agg(F.avg(y).alias("_m_store"))
    glob = t.agg(F.avg(y).alias("_m_all"))
    s = score.withColumn("_dow", dow("invoice_date"))
    s = s.join(by_dow, ["store_id", "_dow"], "left").join(by_store, "store_id", "left")
    s = one_row_join(s, glob)
    return s.withColumn(out, F.coalesce("_m_dow", "_m_store", "_m_all")).drop("_dow", "_m_dow", "_m_store", "_m_all")


BUCKETS = ["rain_bucket", "snow_bucket", "heat_bucket", "cold_bucket"]


def fit_bucket_effects(train: DataFrame, target: str = "oc_count", base: str = "base",
                       buckets: Sequence[str] = BUCKETS, approx: bool = False) -> DataFrame:
    """Median of ln((y + 1e-6) / base) per bucket value, on training rows with a target.

    Returns one row per (bucket, value): a small table bounded by the number
    of bucket values. Each bucket value gathers a large share of all rows, so
    `approx` switches the median to a bounded sketch for very large panels.
    """
    t = train.filter(F.col(target).isNotNull())
    resid = F.ln((F.col(target) + 1e-6) / F.col(base))
    long = t.select(resid.alias("_r"), F.explode(F.array(*[
        F.struct(F.lit(b).alias("bucket"), F.col(b).alias("value")) for b in buckets])).alias("_b"))
    long = long.select("_r", "_b.*")
    sizes = [F.count(F.lit(1)).alias("n")]
    if approx:
        return long.groupBy("bucket", "value").agg(quantile("_r", 0.5, True).alias("effect"), *sizes)
    medians = grouped_quantiles(long, ["bucket", "value"], "_r", [0.5])
    return long.groupBy("bucket", "value").agg(*sizes).join(medians, ["bucket", "value"]) \
        .select("bucket", "value", F.col("quantiles")[0].alias("effect"), "n")


def apply_bucket_effects(score: DataFrame, effects: DataFrame, base: str = "base",
                         buckets: Sequence[str] = BUCKETS) -> DataFrame:
    """pred = base × exp(sum of the row's bucket effects); unseen values count 0."""
    # One row per bucket value: a fixed, small vocabulary.
    eff = F.broadcast(effects.select("bucket", "value", "effect"))
    out = score
    total = F.lit(0.0)
    for b in buckets:
        e = eff.filter(F.col("bucket") == b).select(F.col("value").alias(b), F.col("effect").alias(f"_e_{b}"))
        out = out.join(e, b, "left")
        total = total + F.coalesce(F.col(f"_e_{b}"), F.lit(0.0))
    return out.withColumn("pred", F.col(base) * F.exp(total)).drop(*[f"_e_{b}" for b in buckets])


def momentum_base(m1: str = "m1", roll_short: str = "oc_roll7", roll_long: str = "oc_roll28") -> Column:
    """Weekday baseline × recent momentum (short / long trailing mean, clipped to [0.7, 1.3]), at least 1e-6."""
    ratio = F.try_divide(F.col(roll_short), F.nullif(F.col(roll_long), F.lit(0.0)))
    ratio = F.when(ratio.isNull(), 1.0).otherwise(F.least(F.greatest(ratio, F.lit(0.7)), F.lit(1.3)))
    return F.greatest(F.lit(1e-6), F.col(m1) * ratio)


def residual_intervals(calibration: DataFrame, score: DataFrame, by: str = "severity_label",
                       min_rows: int = 200, q: tuple[float, float] = (0.025, 0.975),
                       actual: str = "actual", pred: str = "pred", approx: bool = False) -> DataFrame:
    """Bounds from calibration residual percentiles per label, global for thin or unseen labels.

    lower = max(0, pred + q_lo); upper = max(lower, pred + q_hi). Calibration
    rows without an actual are ignored. The per-label table is bounded by the
    number of labels and is broadcast. `approx` takes the percentiles from a
    bounded sketch, for calibration sets too large for exact percentiles.
    """
    cal = calibration.filter(F.col(actual).isNotNull() & F.col(pred).isNotNull()) \
        .withColumn("_r", F.col(actual) - F.col(pred))
    qs = [q[0], q[1]]
    if approx:
        found = cal.groupBy(by).agg(quantile("_r", qs, True).alias("quantiles"))
        glob = cal.agg(quantile("_r", qs, True).alias("quantiles"))
    else:
        found, glob = grouped_quantiles(cal, [by], "_r", qs), grouped_quantiles(cal, [], "_r", qs)
    thick = cal.groupBy(by).count().filter(F.col("count") >= min_rows).select(by)
    per = found.join(thick, by, "left_semi").select(by, F.col("quantiles")[0].alias("_lo_l"), F.col("quantiles")[1].alias("_hi_l"))
    glob = glob.select(F.col("quantiles")[0].alias("_lo_g"), F.col("quantiles")[1].alias("_hi_g"))
    # One row per label with enough calibration rows: bounded by the label vocabulary.
    s = one_row_join(score.join(F.broadcast(per), by, "left"), glob)
    lower = F.greatest(F.lit(0.0), F.col(pred) + F.coalesce("_lo_l", "_lo_g"))
    s = s.withColumn("lower", lower)
    s = s.withColumn("upper", F.greatest(F.col("lower"), F.col(pred) + F.coalesce("_hi_l", "_hi_g")))
    return s.drop("_lo_l", "_hi_l", "_lo_g", "_hi_g")


def reconcile(df: DataFrame, invoice: str = "raw_invoice", non_fleet: str = "raw_non_fleet",
              fleet: str = "raw_fleet") -> DataFrame:
    """Make invoice, non-fleet and fleet forecasts consistent.

    Each is floored at 0; then OC = min(non-fleet + fleet, invoices),
    fleet = min(fleet, OC) and non-fleet = OC − fleet, in that order.
    """
    inv = F.greatest(F.col(invoice), F.lit(0.0))
    nf = F.greatest(F.col(non_fleet), F.lit(0.0))
    fl = F.greatest(F.col(fleet), F.lit(0.0))
    out = df.withColumns({"pred_invoice": inv, "pred_oc_total": F.least(nf + fl, inv)})
    out = out.withColumn("pred_fleet_oc", F.least(fl, F.col("pred_oc_total")))
    return out.withColumn("pred_non_fleet_oc", F.col("pred_oc_total") - F.col("pred_fleet_oc"))


def widen_for_risk(df: DataFrame, risk: str = "risk", pred: str = "pred", baseline: str = "baseline") -> DataFrame:
    """Widen bounds on calendar-risky days and flag them.

    Risk ≥ 0.85 scales bounds by 0.75 and 1.25, risk ≥ 0.6 by 0.88 and 1.12.
    Bounds then contain the point and are floored at 0.
    """
    r = F.col(risk)
    lo = F.when(r >= 0.85, F.col("lower") * 0.75).when(r >= 0.6, F.col("lower") * 0.88).otherwise(F.col("lower"))
    hi = F.when(r >= 0.85, F.col("upper") * 1.25).when(r >= 0.6, F.col("upper") * 1.12).otherwise(F.col("upper"))
    return df.withColumns({
        "lower": F.greatest(F.lit(0.0), F.least(lo, F.col(pred))),
        "upper": F.greatest(F.lit(0.0), F.greatest(hi, F.col(pred))),
        "warning": F.coalesce(r >= 0.6, F.lit(False)),
        "pct_vs_baseline": F.try_divide(100.0 * (F.col(pred) - F.col(baseline)), F.nullif(F.col(baseline),
                                                                                        F.lit(0.0))),
    })


# Serving class → the per-store history condition it reads (heavy snow reads
# any snow; high wind always uses the network figure).
CLASS_TO_STORE_CONDITION = {
    "very_cold": "Very Cold", "hot": "Hot", "light_rain": "Light Rain", "heavy_rain": "Heavy Rain",
    "any_snow": "Any Snow", "heavy_snow": "Any Snow", "freezing": "Freezing", "severe": "Severe Weather",
}
# Serving class → the network effect-table condition of the same weather.
CLASS_TO_NETWORK_CONDITION = {
    "very_cold": "Very Cold (0–7°C)", "hot": "Hot (27–35°C)", "light_rain": "Light Rain",
    "heavy_rain": "Heavy Rain", "any_snow": "Any Snow", "heavy_snow": "Heavy Snow",
    "freezing": "Freezing (≤0°C)", "high_wind": "High Wind", "severe": "Severe (score ≥ 3)",
}


def _map_col(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def network_effects_by_class(effects: DataFrame) -> DataFrame:
    """Per serving class, the network mean effect of its condition (at most one row per class)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("weather_class"), F.lit(v).alias("condition"))
                                for k, v in CLASS_TO_NETWORK_CONDITION.items()]))
    m = effects.sparkSession.range(1).select(pairs.alias("p")).select("p.*")
    return m.join(effects.select("condition", F.col("mean_pct").alias("network_pct")), "condition", "inner") \
        .select("weather_class", "network_pct")


def add_impact_pct(days: DataFrame, history: DataFrame, network: DataFrame) -> DataFrame:
    """pct_impact per day from the store's own history for the class, else the network, else 0; clear is 0."""
    d = days.withColumn("_hist_condition", F.when(F.col("weather_class") != "high_wind",
                                                  _map_col(CLASS_TO_STORE_CONDITION, F.col("weather_class"))))
    hist = history.select("store_id", F.col("condition").alias("_hist_condition"), F.col("pct_vs_normal").alias("_store_pct"))
    d = join_requests(d, hist, ["store_id", "_hist_condition"])
    d = d.join(F.broadcast(network), "weather_class", "left")  # at most one row per weather class
    pct = F.when(F.col("weather_class") == "clear", F.lit(0.0)).otherwise(
        F.coalesce("_store_pct", "network_pct", F.lit(0.0)))
    return d.withColumn("pct_impact", pct).drop("_hist_condition", "_store_pct", "network_pct")


def add_typical(days: DataFrame, typical: DataFrame, d: str = "forecast_date") -> DataFrame:
    """Join typical demand for the store, the day's weekday and month."""
    t = typical.select("store_id", "dow", "month", "typical_oc")
    days = days.withColumns({"dow": dow(d), "month": F.month(d).cast("int")})
    return join_requests(days, t, ["store_id", "dow", "month"]).drop("dow", "month")


def planning_range(typical: str = "typical_oc", pct: str = "pct_impact") -> dict[str, Column]:
    """Rounded point and the ±(0.15·typical + 3)·1.3 planning range, both rounded half to even."""
    point = F.bround(F.col(typical) * (1 + F.col(pct) / 100.0), 0)
    band = F.bround((0.15 * F.col(typical) + 3) * 1.3, 0)
    return {"predicted_oc": point.cast("bigint"),
            "range_low": F.greatest(F.lit(0.0), point - band).cast("bigint"),
            "range_high": (point + band).cast("bigint")}


# Share of the store's rain or snow impact applied to each serving class by
# the older sensitivity forecast.
SENSITIVITY_SHARES = {"light_rain": ("rain", 0.4), "heavy_rain": ("rain", 1.0), "severe": ("rain", 0.8),
                      "any_snow": ("snow", 0.6)}


def sensitivity_pct(rain_pct: Column, snow_pct: Column, network_pct: Column) -> Column:
    """Percent impact of a serving class from the store's rain and snow impacts, else the network figure."""
    cls = F.col("weather_class")
    out = F.coalesce(network_pct, F.lit(0.0))
    for name, (kind, share) in SENSITIVITY_SHARES.items():
        out = F.when(cls == name, (rain_pct if kind == "rain" else snow_pct) * share).otherwise(out)
    return F.when(cls == "clear", F.lit(0.0)).otherwise(out)


def latest_payload_as_of(requests: DataFrame, payload_rows: DataFrame, time_col: str = "received_at") -> DataFrame:
    """For each request, the store's latest valid payload fetched on or before the request time.

    An as-of join without pairing every request with every fetch: each
    store's fetches become validity intervals [fetched_at, next fetched_at),
    the intervals are spread over the calendar days they cover, and requests
    join them on (store, day) before a range filter. A store fetched often
    thus contributes only the intervals overlapping each day, and the hot
    store's requests spread over all its days instead of one join key.
    """
    fetches = payload_rows.select("store_id", "fetch_id", "fetched_at").distinct()
    w = Window.partitionBy("store_id").orderBy("fetched_at", "fetch_id")
    iv = fetches.withColumn("_until", F.lead("fetched_at").over(w))
    last_day = requests.agg(F.max(F.to_date(time_col)).alias("_last_day"))
    iv = one_row_join(iv, last_day)
    iv = iv.withColumn("_day", F.explode(F.sequence(
        F.to_date("fetched_at"),
        F.coalesce(F.to_date("_until"), F.greatest(F.col("_last_day"), F.to_date("fetched_at"))))))
    r = requests.withColumn("_day", F.to_date(time_col))
    j = r.join(iv.drop("_last_day"), ["store_id", "_day"], "inner").filter(
        (F.col(time_col) >= F.col("fetched_at")) & (F.col("_until").isNull() | (F.col(time_col) < F.col("_until"))))
    return j.drop("_day", "_until")
