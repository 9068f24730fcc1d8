"""Forecast evaluation: error metrics, interval coverage, breakdowns, histograms and top misses.

Metrics are single grouped aggregations over (actual, prediction) rows, and
exact percentiles of large groups come from one distributed selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormpanel.functions.stats import cut_right_closed, quantile
from stormpanel.operators.effects import one_row_join, tag_conditions
from stormpanel.operators.layout import MAX_BROADCAST_ROWS
from stormpanel.storage import cut_lineage


# Right-closed bins of daily volume.
VOLUME_EDGES = [0, 10, 30, 60, 100, 200]


def _err(y: str, p: str) -> tuple[Column, Column]:
    e = F.col(p) - F.col(y)
    return e, F.abs(e)


def metric_aggs(y: str = "actual", p: str = "pred", approx: bool = False, quantiles: bool = True) -> list[Column]:
    """MAE, MSE, RMSE, R², bias, WAPE, masked and floored MAPE, P90/P95 and max absolute error.

    The error percentiles are exact unless `approx`, which bounds their memory
    for groups with very many rows.
    """
    yv = F.col(y).cast("double")
    e, ae = _err(y, p)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(yv) * F.count(F.lit(1))).alias("_sst"),
        F.avg(e).alias("bias"),
        (100.0 * F.sum(ae) / (F.sum(F.abs(yv)) + 1e-9)).alias("wape"),
        (100.0 * F.avg(F.when(yv >= 1, ae / F.abs(yv)))).alias("mape_masked"),
        (100.0 * F.avg(ae / F.greatest(F.abs(yv), F.lit(1.0)))).alias("mape_floored"),
        F.max(ae).alias("max_abs"),
    ] + ([quantile(ae, [0.9, 0.95], approx).alias("_pq")] if quantiles else [])


def _finish_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, F.col("n").cast("bigint"), "mae", "mse", "rmse",
                     F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                     "bias", "wape", "mape_masked", "mape_floored",
                     F.col("_pq")[0].alias("p90_abs"), F.col("_pq")[1].alias("p95_abs"), "max_abs")


def regression_metrics(df: DataFrame, y: str = "actual", p: str = "pred", by: str | None = "store_id",
                       approx: bool = False) -> DataFrame:
    """Metrics overall (scope 'all') and, when `by` is given, per value of `by` (scope = `by` name).

    The overall row's percentiles span every row: they come from distributed
    exact selection (`exact_quantiles`), or from a bounded sketch with
    `approx`. Per-key rows keep exact grouped percentiles.
    """
    rows = df.filter(F.col(y).isNotNull() & F.col(p).isNotNull())
    if approx:
        whole = rows.agg(*metric_aggs(y, p, approx=True))
    else:
        p90, p95 = exact_quantiles(rows.select(F.abs(F.col(p) - F.col(y)).alias("_ae")), "_ae", [0.9, 0.95])
        whole = rows.agg(*metric_aggs(y, p, quantiles=False)).withColumn(
            "_pq", F.array(F.lit(p90).cast("double"), F.lit(p95).cast("double")))
    overall = _finish_metrics(whole, []).select(
        F.lit("all").alias("scope"), F.lit(None).cast("bigint").alias(by or "key"), "*")
    if by is None:
        return overall
    per = _finish_metrics(rows.groupBy(by).agg(*metric_aggs(y, p)), [by]).select(
        F.lit(by.replace("_id", "")).alias("scope"), "*")
    return overall.unionByName(per)


def interval_scopes() -> list[tuple[str, Column]]:
    """Overlapping weather scopes for interval quality; every row is in 'all'."""
    return [
        ("all", F.lit(True)),
        ("clear", F.col("severity") == 0),
        ("heavy_rain", F.col("has_heavy_rain") == 1),
        ("any_snow", F.col("has_snow") == 1),
        ("freezing", F.col("is_freezing") == 1),
        ("high_wind", F.col("has_high_wind") == 1),
        ("severe", F.col("severity") >= 3),
    ]


def interval_metrics(df: DataFrame, y: str = "actual", p: str = "pred") -> DataFrame:
    """Inclusive coverage, mean width and MAE overall and on overlapping weather scopes."""
    rows = df.filter(F.col(y).isNotNull())
    inr = (F.col(y) >= F.col("lower")) & (F.col(y) <= F.col("upper"))
    return (tag_conditions(rows, interval_scopes(), "scope").groupBy("scope").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(inr.cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"),
        F.avg(F.abs(F.col(y) - F.col(p))).alias("mae")))


def error_breakdown(df: DataFrame, dims: dict[str, Column], y: str = "actual", p: str = "pred") -> DataFrame:
    """Errors per value of each dimension.

    `dims` maps a dimension name to the expression giving its value; values
    are reported as text. Every row counts once in each dimension.
    """
    tags = F.array(*(F.struct(F.lit(k).alias("dimension"), v.cast("string").alias("value")) for k, v in dims.items()))
    e = F.col(p) - F.col(y)
    rows = df.filter(F.col(y).isNotNull()).select(
        F.explode(tags).alias("_tag"), F.col(y).cast("double").alias("_y"), F.col(p).alias("_p"), e.alias("_e"),
        F.abs(e).alias("_ae")).select("_tag.*", "_y", "_p", "_e", "_ae")
    means = rows.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("_y").alias("mean_actual"), F.avg("_p").alias("mean_pred"),
        F.avg("_ae").alias("mae"), F.avg("_e").alias("bias"))
    p95 = grouped_quantiles(rows, ["dimension", "value"], "_ae", [0.95]) \
        .select(F.col("dimension").alias("_d"), F.col("value").alias("_v"), F.col("quantiles")[0].alias("p95_abs"))
    same = (F.col("dimension") == F.col("_d")) & F.col("value").eqNullSafe(F.col("_v"))
    return means.join(p95, same, "left").drop("_d", "_v")


def volume_quartile_errors(df: DataFrame, y: str = "actual", p: str = "pred") -> DataFrame:
    """Errors by store-size quartile; edges are exact percentiles of store mean demand over rows.

    Quartiles are right-closed, so tied stores share a quartile (`ntile`
    would split them).
    """
    rows = df.filter(F.col(y).isNotNull())
    means = rows.groupBy("store_id").agg(F.avg(F.col(y).cast("double")).alias("store_mean"))
    rows = rows.join(means, "store_id")
    edges = rows.agg(quantile("store_mean", [0.25, 0.5, 0.75]).alias("_e"),
                     F.max("store_mean").alias("_max"))
    rows = one_row_join(rows, edges)
    e1, e2, e3 = F.col("_e")[0], F.col("_e")[1], F.col("_e")[2]
    q = F.when(F.col("store_mean") <= e1, 1).when(F.col("store_mean") <= e2, 2) \
        .when(F.col("store_mean") <= e3, 3).otherwise(4)
    rows = rows.withColumn("quartile", q.cast("int"))
    edge = F.when(F.col("quartile") == 1, e1).when(F.col("quartile") == 2, e2) \
        .when(F.col("quartile") == 3, e3).otherwise(F.col("_max"))
    e = F.col(p) - F.col(y)
    return rows.withColumn("_edge", edge).groupBy("quartile").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.count_distinct("store_id").alias("n_stores"),
        F.first("_edge").alias("upper_edge"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"))


def bias_summary(df: DataFrame, y: str = "actual", p: str = "pred") -> DataFrame:
    """Over- versus under-predictions (zero error counts as under) with the worst month and store by MAE."""
    rows = df.filter(F.col(y).isNotNull()).withColumn("_e", F.col(p) - F.col(y))
    ae = F.abs(F.col("_e"))
    worst_month = (rows.groupBy(F.month("invoice_date").alias("m")).agg(F.avg(ae).alias("_mae"))
                   .agg(F.min_by("m", F.struct(-F.col("_mae"), F.col("m"))).alias("worst_month")))
    worst_store = (rows.groupBy("store_id").agg(F.avg(ae).alias("_mae"))
                   .agg(F.min_by("store_id", F.struct(-F.col("_mae"), F.col("store_id"))).alias("worst_store")))
    sides = rows.withColumn("side", F.when(F.col("_e") > 0, "over").otherwise("under")).groupBy("side").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("_e").alias("mean_error"),
        F.avg(ae).alias("mean_abs_error"))
    return one_row_join(one_row_join(sides, worst_month), worst_store).select(
        "side", "n", "mean_error", "mean_abs_error", F.col("worst_month").cast("int"), "worst_store")


def compare_forecasts(a: DataFrame, b: DataFrame, keys: Sequence[str] = ("store_id", "invoice_date"),
                      y: str = "actual", p: str = "pred") -> DataFrame:
    """Align two forecasts on their keys; per-row errors and gain (positive when b is better)."""
    left = a.select(*keys, F.col(y).alias("actual"), F.col(p).alias("pred_a"))
    right = b.select(*keys, F.col(p).alias("pred_b"))
    j = left.join(right, list(keys), "inner").filter(
        F.col("actual").isNotNull() & F.col("pred_a").isNotNull() & F.col("pred_b").isNotNull())
    j = j.withColumns({"err_a": F.abs(F.col("actual") - F.col("pred_a")),
                       "err_b": F.abs(F.col("actual") - F.col("pred_b"))})
    return j.withColumn("gain", F.col("err_a") - F.col("err_b"))


def error_histogram(df: DataFrame, bins: int = 50, y: str = "actual", p: str = "pred") -> DataFrame:
    """Counts of absolute error in equal-width bins over [0, max]; the max joins the last bin."""
    rows = df.filter(F.col(y).isNotNull()).select(F.abs(F.col(y) - F.col(p)).alias("_e"))
    mx = rows.agg(F.max("_e").alias("_max"))
    b = F.when(F.col("_max") == 0, 1).otherwise(
        F.least(F.floor(bins * F.col("_e") / F.col("_max")) + 1, F.lit(bins)))
    counts = one_row_join(rows, mx).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = mx.select("_max", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = F.col("_max") / bins
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), ((F.col("bin") - 1) * width).alias("lower"), (F.col("bin") * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given total order, with rank 1..k.

    Spark plans this as a top-k per partition followed by a merge, so only
    k rows per partition move.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def grouped_quantiles(rows: DataFrame, by: Sequence[str], value: str, qs: Sequence[float], bins: int = 1024) -> DataFrame:
    """Exact quantiles of `value` in every group: the columns of `by`, and `quantiles` in the order of `qs`.

    Linear interpolation at position q·(n−1), as NumPy does; NULL and NaN are ignored, and groups without values have no
    row. All groups and ranks are searched together: each pass counts the values around every wanted rank in equal bins
    and goes on inside the bin that holds it, until that is a single value. Counts combine before the shuffle, so a group
    may hold any share of the rows. The bounds are broadcast unless there are very many groups.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0).alias("_all"))
    data = cut_lineage(rows.select(group.alias("_g"), F.col(value).cast("double").alias("_x"))
                       .filter(F.col("_x").isNotNull() & ~F.isnan("_x")))
    place = lambda q: F.lit(float(q)) * (F.col("n") - 1)
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(place(q)), F.ceil(place(q))) for q in qs))))
    sizes = cut_lineage(data.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")))
    ranked = cut_lineage(sizes.select("_g", F.explode(ranks).alias("rank"), F.lit(0).cast("long").alias("below"), "lo", "hi"))
    found = ranked.filter("lo = hi")
    small = F.broadcast if ranked.count() <= MAX_BROADCAST_ROWS else (lambda df: df)
    while not (wide := ranked.filter("lo < hi")).isEmpty():
        spans = small(wide.select("_g", "lo", "hi", "below").distinct())
        share = (F.col("_x") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        counts = data.join(spans, "_g").filter(F.col("_x").between(F.col("lo"), F.col("hi"))) \
            .groupBy("_g", "lo", "hi", "below", F.least(F.floor(share * bins), F.lit(bins - 1)).alias("bin")) \
            .agg(F.count(F.lit(1)).alias("c"), F.min("_x").alias("least"), F.max("_x").alias("most"))
        earlier = Window.partitionBy("_g", "lo", "hi").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("before", F.col("below") + F.coalesce(F.sum("c").over(earlier), F.lit(0)))
        ranked = cut_lineage(wide.join(counts.drop("below"), ["_g", "lo", "hi"])
                             .filter((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("c")))
                             .select("_g", "rank", F.col("before").alias("below"), F.col("least").alias("lo"), F.col("most").alias("hi")))
        found = found.unionByName(ranked.filter("lo = hi"))
    values = found.groupBy("_g").agg(F.map_from_entries(F.collect_list(F.struct("rank", "lo"))).alias("at")).join(sizes.select("_g", "n"), "_g")

    def between(q: float) -> Column:
        low, high = (F.col("at")[f(place(q))] for f in (F.floor, F.ceil))
        return low + (high - low) * (place(q) - F.floor(place(q)))

    return values.select(*(F.col("_g")[c].alias(c) for c in by), F.array(*map(between, qs)).alias("quantiles"))


def accuracy_by_dimension(rows: DataFrame, keys: Sequence[str], dims: Sequence[str]) -> DataFrame:
    """Accuracy per `keys`, over all rows (dimension 'all') and for every value of each of `dims`.

    Reads actual, pred, lower_90 and upper_90; coverage counts actuals inside the bounds, inclusive.
    """
    tags = F.array(*(F.struct(F.lit(d).alias("dimension"), v.cast("string").alias("value"))
                     for d, v in [("all", F.lit("all")), *((d, F.col(d)) for d in dims)]))
    tagged = rows.withColumn("_tag", F.explode(tags)).select("*", "_tag.*").filter(F.col("value").isNotNull()) \
        .withColumn("_error", F.abs(F.col("pred") - F.col("actual")))
    groups = [*keys, "dimension", "value"]
    inside = F.col("actual").between(F.col("lower_90"), F.col("upper_90"))
    found = tagged.groupBy(*groups).agg(*metric_aggs("actual", "pred", quantiles=False), F.avg(inside.cast("double")).alias("coverage"))
    p95 = grouped_quantiles(tagged, groups, "_error", [0.95])
    return found.join(p95, groups).select(
        *groups, F.col("n").cast("bigint").alias("n"), "mae", "rmse", F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        "bias", F.col("quantiles")[0].alias("p95_abs"), "coverage")


def exact_quantiles(values: DataFrame, col: str, qs: Sequence[float], bins: int = 2048,
                    small: int = 50_000) -> list[float | None]:
    """Exact quantiles of one column over all rows, by distributed selection.

    Linear interpolation at position q·(n−1), as NumPy does. Instead of one
    task holding every distinct value, each pass histograms the candidate
    range into `bins` equal-width bins (count, min and max per bin, combined
    map-side), keeps the bin holding the wanted rank, and stops once at most
    `small` values remain, which are then ranked exactly. Only per-bin counts
    and that final slice reach the driver. NULL and NaN are ignored.
    """
    x = F.col(col).cast("double")
    # Written once, so the passes below read one column instead of recomputing its lineage.
    data = cut_lineage(values.select(x.alias("_x")).filter(F.col("_x").isNotNull() & ~F.isnan("_x")))
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi")).collect()[0]
    n = stats["n"]
    if n == 0:
        return [None for _ in qs]

    slices: dict[tuple, list[float]] = {}

    def value_at(rank: int) -> float:
        lo, hi, below, size = stats["lo"], stats["hi"], 0, n
        while True:
            if lo == hi:
                return lo
            part = data.filter(F.col("_x").between(lo, hi))
            if size is None:
                size = part.count()
            if size <= small:
                if (lo, hi) not in slices:
                    slices[(lo, hi)] = [r[0] for r in part.orderBy("_x").collect()]
                return slices[(lo, hi)][rank - below]
            width = (hi - lo) / bins
            b = F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
            hist = sorted(part.groupBy(b.alias("b")).agg(F.count(F.lit(1)).alias("c"), F.min("_x").alias("mn"),
                                                        F.max("_x").alias("mx")).collect())
            before = (lo, hi)
            for h in hist:
                if rank - below < h["c"]:
                    lo, hi, size = h["mn"], h["mx"], h["c"]
                    break
                below += h["c"]
            if (lo, hi) == before:
                # The range cannot shrink (values closer than floating-point bins can separate):
                # take the rank with a distributed top-k instead.
                return part.orderBy("_x").limit(rank - below + 1).collect()[-1][0]

    out = []
    cache: dict[int, float] = {}
    for q in qs:
        pos = q * (n - 1)
        r0 = int(pos // 1)
        r1 = min(r0 + 1, n - 1)
        v0 = cache.setdefault(r0, value_at(r0))
        v1 = v0 if r1 == r0 else cache.setdefault(r1, value_at(r1))
        out.append(v0 + (v1 - v0) * (pos - r0))
    return out


def volume_bin_errors(df: DataFrame, y: str = "actual", p: str = "pred") -> DataFrame:
    """Errors by how busy the day really was; days outside all bins are left out."""
    e, ae = _err(y, p)
    return df.withColumn("volume_bin", cut_right_closed(y, VOLUME_EDGES)).filter(F.col("volume_bin").isNotNull()) \
        .groupBy("volume_bin").agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_actual"),
                                   F.avg(p).alias("mean_pred"), F.avg(ae).alias("mae"), F.avg(e).alias("bias"))


def forecast_scoreboard(compared: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Metrics of the two forecasts of `compare_forecasts` side by side; gains are against the first one."""
    y = F.col("actual")
    aggs = [F.count(F.lit(1)).alias("n")]
    for side, other in ("ab", "ba"):
        e, ae = F.col(f"pred_{side}") - y, F.col(f"err_{side}")
        aggs += [F.avg(ae).alias(f"mae_{side}"), F.sqrt(F.avg(e * e)).alias(f"rmse_{side}"), F.avg(e).alias(f"bias_{side}"),
                 (100.0 * F.avg(F.when(y >= 1, ae / y))).alias(f"mape_{side}"),
                 F.count_if(ae < F.col(f"err_{other}")).alias(f"n_better_{side}")]
    rows = F.array(*[F.struct(
        F.lit(name).alias("forecast"), "n", *[F.col(f"{m}_{side}").alias(m) for m in ("mae", "rmse", "bias", "mape", "n_better")],
        (F.col("mae_a") - F.col(f"mae_{side}")).alias("mae_gain"), (F.col("mape_a") - F.col(f"mape_{side}")).alias("mape_gain"))
        for name, side in zip(names, "ab", strict=True)])
    return compared.agg(*aggs).select(F.inline(rows))


def target_diagnostics(df: DataFrame, y: str = "actual", p: str = "pred") -> DataFrame:
    """One row on a forecast: error, bias, its worst month and store, errors at small and large stores, and misses each way."""
    e, ae = _err(y, p)
    rows = df.filter(F.col(y).isNotNull())
    out = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(ae).alias("mae"), F.avg(e).alias("bias"),
                   F.count_if(e < 0).alias("n_under"), F.count_if(e > 0).alias("n_over"))
    for name, value in (("month", F.month("invoice_date")), ("store", F.col("store_id"))):
        worst = F.max(F.struct("mae", (-F.col("value")).alias("value")))  # ties go to the smaller number
        worst = rows.groupBy(value.alias("value")).agg(F.avg(ae).alias("mae")).agg(worst.alias("_w"))
        out = one_row_join(out, worst.select((-F.col("_w.value")).alias(f"worst_{name}"),
                                             F.col("_w.mae").alias(f"worst_{name}_mae")))
    by_size = volume_quartile_errors(rows, y, p).agg(
        F.max(F.when(F.col("quartile") == 1, F.col("mae"))).alias("low_volume_mae"),
        F.max(F.when(F.col("quartile") == 4, F.col("mae"))).alias("very_high_volume_mae"))
    return one_row_join(out, by_size).select("n", "mae", "bias", "worst_month", "worst_month_mae", "worst_store",
                                             "worst_store_mae", "low_volume_mae", "very_high_volume_mae", "n_under", "n_over")
