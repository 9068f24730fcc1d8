"""Weather effects on demand: abnormal days, normalised clean days and effect tables.

Effect tables follow one pattern: each row is tagged with every condition it
matches (conditions overlap), the tags are exploded, and one grouped
aggregation computes count, mean and sample std for all conditions in a
single pass over the data. The aggregates are algebraic, so Spark combines
them map-side and a condition holding most rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import add_holiday_flags, dow, window_flag
from stormpanel.functions.stats import normal_ci, significant, t_pvalue
from stormpanel.functions.weather import SIDE_BASELINE, flag

TRAIN_END = "2022-12-31"


def flag_abnormal(panel: DataFrame, holidays: DataFrame, train_end: str = TRAIN_END,
                  target: str = "oc_count") -> DataFrame:
    """Flag days that should not count as normal demand.

    Zero days; holidays and the Thanksgiving, Christmas and New Year windows;
    and outliers strictly outside mean ± 2 sample std of the store × weekday ×
    month training history (std 5 when a cell has a single training row).
    `p_abnormal` scores the flags 1.0, 0.7 and 0.5, capped at 1. Cells are
    windows keyed by store, so the store partitioning is reused.
    """
    out = add_holiday_flags(panel, holidays)
    y = F.col(target)
    cell = Window.partitionBy("store_id", dow("invoice_date"), F.month("invoice_date"))
    train_y = F.when(F.col("invoice_date") <= F.lit(train_end).cast("date"), y)
    m = F.avg(train_y).over(cell)
    s = F.coalesce(F.stddev_samp(train_y).over(cell), F.lit(5.0))
    window_hit = ((window_flag("thanksgiving_window") == 1) | (window_flag("christmas_window") == 1)
                  | (window_flag("newyear_window") == 1))
    out = out.withColumns({
        "flag_zero": flag(y == 0),
        "flag_holiday": flag((F.col("is_holiday") == 1) | window_hit),
        "flag_outlier": flag((y < m - 2 * s) | (y > m + 2 * s)),
    })
    return out.withColumns({
        "is_abnormal": flag((F.col("flag_zero") == 1) | (F.col("flag_holiday") == 1) | (F.col("flag_outlier") == 1)),
        "p_abnormal": F.least(F.lit(1.0), 1.0 * F.col("flag_zero") + 0.7 * F.col("flag_holiday")
                              + 0.5 * F.col("flag_outlier")),
    })


def normalize_clean_days(panel: DataFrame, train_end: str = TRAIN_END, target: str = "oc_count",
                         trim: float = 60.0) -> DataFrame:
    """Clean days with demand as % deviation from the store × weekday × month × year mean.

    Clean means not abnormal and positive demand, in a cell that has a clean
    row on or before `train_end`. The cell mean is taken over clean days and
    before trimming; rows with |pct_norm| above `trim` are then dropped.
    Expects `is_abnormal` and any lag columns to be computed on the full panel
    beforehand.
    """
    d = F.col("invoice_date")
    clean = panel.filter((F.col("is_abnormal") == 0) & (F.col(target) > 0))
    cell = Window.partitionBy("store_id", dow("invoice_date"), F.month("invoice_date"), F.year("invoice_date"))
    clean = clean.withColumns({
        "cell_mean": F.avg(F.col(target).cast("double")).over(cell),
        "_cell_trained": F.max(flag(d <= F.lit(train_end).cast("date"))).over(cell),
    }).filter(F.col("_cell_trained") == 1).drop("_cell_trained")
    clean = clean.withColumn("pct_norm", 100.0 * (F.col(target) - F.col("cell_mean")) / F.col("cell_mean"))
    return clean.filter(F.col("pct_norm").between(-trim, trim))


def _is(name: str) -> Column:
    return F.col(name) == 1


def _not(name: str) -> Column:
    return F.col(name) == 0


def effect_conditions() -> list[tuple[str, Column]]:
    """The fourteen overlapping conditions of the network effect table, in report order."""
    return [
        ("Clear / Mild (baseline)", (F.col("severity") == 0) & _not("has_rain") & _not("has_snow")),
        ("Light Rain", _is("has_rain") & _not("has_heavy_rain")),
        ("Heavy Rain", _is("has_heavy_rain")),
        ("Any Snow", _is("has_snow") & _not("has_heavy_snow")),
        ("Heavy Snow", _is("has_heavy_snow")),
        ("Freezing (≤0°C)", _is("is_freezing")),
        ("Very Cold (0–7°C)", _is("is_very_cold")),
        ("Hot (27–35°C)", _is("is_hot")),
        ("High Wind", _is("has_high_wind")),
        ("Severe (score ≥ 3)", F.col("severity") >= 3),
        ("Day After Heavy Snow", _is("heavy_snow_lag1") & _not("has_snow")),
        ("Day 2 After Heavy Snow", _is("heavy_snow_lag2") & _not("heavy_snow_lag1") & _not("has_snow")),
        ("Day 3 After Heavy Snow", _is("heavy_snow_lag3") & _not("heavy_snow_lag2") & _not("has_snow")),
        ("Day After Heavy Rain", _is("heavy_rain_lag1") & _not("has_rain")),
    ]


def tag_conditions(df: DataFrame, conditions: Sequence[tuple[str, Column]], out: str = "condition") -> DataFrame:
    """One row per (input row, matching condition); rows matching nothing drop."""
    tags = F.array(*[F.when(pred, F.lit(name)) for name, pred in conditions])
    return df.withColumn(out, F.explode(F.array_compact(tags)))


def impact_table(clean: DataFrame, conditions: Sequence[tuple[str, Column]] | None = None,
                 value: str = "pct_norm", min_days: int = 100) -> DataFrame:
    """Per condition: n, mean (2 dp), normal 95% CI (3 dp) and whether it excludes zero."""
    conditions = effect_conditions() if conditions is None else conditions
    agg = (tag_conditions(clean.filter(F.col(value).isNotNull()), conditions)
           .groupBy("condition")
           .agg(F.count(F.lit(1)).alias("n_days"), F.avg(value).alias("_m"), F.stddev_samp(value).alias("_s")))
    lo, hi = normal_ci("_m", "_s", "n_days")
    return (agg.filter(F.col("n_days") >= min_days)
            .select("condition", F.col("n_days").cast("bigint"), F.round("_m", 2).alias("mean_pct"),
                    F.round(lo, 3).alias("ci_low"), F.round(hi, 3).alias("ci_high"),
                    significant(lo, hi).alias("significant")))


def store_history_conditions() -> list[tuple[str, Column]]:
    """Conditions of the per-store history shown to store managers; they overlap."""
    return [
        ("Normal (no weather)", F.col("severity") == 0),
        ("Light Rain", _is("has_rain") & _not("has_heavy_rain")),
        ("Heavy Rain", _is("has_heavy_rain")),
        ("Any Snow", _is("has_snow")),
        ("Freezing", _is("is_freezing")),
        ("Very Cold", _is("is_very_cold")),
        ("Hot", _is("is_hot")),
        ("Severe Weather", F.col("severity") >= 3),
    ]


STORE_NORMAL = "Normal (no weather)"


def store_condition_means(flagged: DataFrame, min_days: int = 5, target: str = "oc_count") -> DataFrame:
    """Per store and condition on normal-demand days: n_days, mean and pct against the store's calm-day mean.

    `pct` is NULL when the store has no severity-0 day. Grouping is by store
    first, so it reuses the store partitioning.
    """
    days = flagged.filter((F.col("is_abnormal") == 0) & (F.col(target) > 0))
    per = (tag_conditions(days, store_history_conditions())
           .groupBy("store_id", "condition")
           .agg(F.count(F.lit(1)).alias("n_days"), F.avg(F.col(target).cast("double")).alias("_avg")))
    normal = F.max(F.when(F.col("condition") == STORE_NORMAL, F.col("_avg"))).over(Window.partitionBy("store_id"))
    per = per.withColumn("_normal", normal)
    return (per.filter(F.col("n_days") >= min_days)
            .select("store_id", "condition", F.col("n_days").cast("bigint"), F.col("_avg").alias("mean"),
                    F.try_divide(100.0 * (F.col("_avg") - F.col("_normal")), F.col("_normal")).alias("pct")))


def store_history(flagged: DataFrame, min_days: int = 5, target: str = "oc_count") -> DataFrame:
    """`store_condition_means` as shown to store managers: means and percentages rounded to one decimal."""
    return store_condition_means(flagged, min_days, target).select(
        "store_id", "condition", "n_days", F.round("mean", 1).alias("avg_oc"), F.round("pct", 1).alias("pct_vs_normal"))


def region_history(per_store: DataFrame, stores: DataFrame) -> DataFrame:
    """Per region and condition: the plain mean over stores of `store_condition_means`, with a normal 95% CI."""
    regions = stores.filter(F.col("region_id").isNotNull()).select("store_id", "region_id")
    agg = per_store.filter(F.col("pct").isNotNull()).join(regions, "store_id").groupBy("region_id", "condition").agg(
        F.count(F.lit(1)).alias("n_stores"), F.sum("n_days").alias("n_days"), F.avg("pct").alias("mean_pct"),
        F.stddev_samp("pct").alias("_s"))
    lo, hi = normal_ci("mean_pct", "_s", "n_stores")
    return agg.select("region_id", "condition", "n_stores", "n_days", "mean_pct", lo.alias("ci_low"), hi.alias("ci_high"))


def impact_by_group(clean: DataFrame, group: str, condition: Column, min_days: int = 50,
                    value: str = "pct_norm") -> DataFrame:
    """Effect of one condition per group value with a normal CI, ranked from most harmed."""
    agg = (clean.filter(condition & F.col(group).isNotNull() & F.col(value).isNotNull())
           .groupBy(group)
           .agg(F.count(F.lit(1)).alias("n_days"), F.avg(value).alias("mean_pct"), F.stddev_samp(value).alias("_s"))
           .filter(F.col("n_days") >= min_days))
    lo, hi = normal_ci("mean_pct", "_s", "n_days")
    # One row per group value: a global rank over a table of that size is cheap.
    rank = F.row_number().over(Window.orderBy("mean_pct", group)).cast("int")
    return agg.select(group, F.col("n_days").cast("bigint"), "mean_pct", lo.alias("ci_low"), hi.alias("ci_high"),
                      rank.alias("rank"))


def one_row_join(df: DataFrame, one_row: DataFrame, how: str = "left") -> DataFrame:
    """Attach the columns of an at-most-one-row aggregate to every row.

    The aggregate runs once as a scalar subquery and its values are inlined
    as constants, so no join is planned; an empty aggregate gives NULLs and
    more than one row fails the query. `how` is kept for readability: the
    result always keeps every row of `df`.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias("_one")).scalar()
    return df.withColumn("_one", packed).withColumns({c: F.col("_one").getField(c) for c in cols}).drop("_one")


def segment_impact(clean: DataFrame, dependency: DataFrame, q: float = 0.75, value: str = "pct_norm") -> DataFrame:
    """Heavy-rain effect for rows at or above versus below the q-quantile of fleet dependency.

    The quantile is exact and taken over rows, not stores.
    """
    rows = clean.join(dependency.select("store_id", "fleet_dependency"), "store_id", "inner") \
        .filter(F.col("fleet_dependency").isNotNull())
    thr = rows.agg(F.percentile("fleet_dependency", F.lit(q)).alias("threshold"))
    rows = one_row_join(rows, thr)
    heavy = F.col("has_heavy_rain") == 1
    return (rows.withColumn("segment", F.when(F.col("fleet_dependency") >= F.col("threshold"), "high")
                            .otherwise("low"))
            .groupBy("segment")
            .agg(F.first("threshold").alias("threshold"),
                 F.count_if(heavy).cast("bigint").alias("n_days"),
                 F.avg(F.when(heavy, F.col(value))).alias("mean_pct")))


def rebound_profile(clean: DataFrame, min_days: int = 30, value: str = "pct_norm") -> DataFrame:
    """Mean normalised demand on the heavy-snow day (offset 0) and the three days after."""
    conds = [
        (0, _is("has_heavy_snow")),
        (1, _is("heavy_snow_lag1") & _not("has_snow")),
        (2, _is("heavy_snow_lag2") & _not("heavy_snow_lag1") & _not("has_snow")),
        (3, _is("heavy_snow_lag3") & _not("heavy_snow_lag2") & _not("has_snow")),
    ]
    tags = F.array(*[F.when(p, F.lit(k)) for k, p in conds])
    return (clean.withColumn("offset", F.explode(F.array_compact(tags)))
            .groupBy("offset")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg(value).alias("mean_pct"))
            .filter(F.col("n_days") > min_days)
            .select(F.col("offset").cast("int"), F.col("n_days").cast("bigint"), "mean_pct"))


def pre_storm_test(clean: DataFrame, min_n: int = 30, alpha: float = 0.05, value: str = "pct_norm") -> DataFrame:
    """Clear days before a heavy rain or snow day against clear days before neither.

    Spark computes the moments of both groups in one aggregation; the pooled
    two-sample t statistic follows, and a vectorised UDF turns the single
    result row into a two-sided p-value.
    """
    clear = clean.filter((F.col("severity") == 0) & _not("has_rain") & _not("has_snow"))
    pre = (F.col("heavy_rain_next") == 1) | (F.col("heavy_snow_next") == 1)
    x = F.col(value)
    agg = clear.agg(
        F.count_if(pre).alias("n_pre"), F.avg(F.when(pre, x)).alias("mean_pre"),
        F.var_samp(F.when(pre, x)).alias("_v1"),
        F.count_if(~pre).alias("n_base"), F.avg(F.when(~pre, x)).alias("mean_base"),
        F.var_samp(F.when(~pre, x)).alias("_v2"))
    n1, n2 = F.col("n_pre").cast("double"), F.col("n_base").cast("double")
    dof = n1 + n2 - 2
    pooled = F.try_divide((n1 - 1) * F.col("_v1") + (n2 - 1) * F.col("_v2"), dof)
    se = F.sqrt(pooled * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    out = agg.withColumns({
        "diff": F.col("mean_pre") - F.col("mean_base"),
        "_dof": dof,
    }).withColumn("t_stat", F.try_divide(F.col("diff"), F.nullif(se, F.lit(0.0))))
    out = out.withColumn("p_value", t_pvalue(F.col("t_stat"), F.col("_dof")))
    return out.select(
        F.col("n_pre").cast("bigint"), "mean_pre", F.col("n_base").cast("bigint"), "mean_base", "diff", "t_stat",
        "p_value",
        F.coalesce((F.col("p_value") < alpha) & (F.col("n_pre") >= min_n) & (F.col("n_base") >= min_n),
                   F.lit(False)).alias("significant"))


def channel_impact(flagged: DataFrame) -> DataFrame:
    """Fleet, retail and total demand on calm days, their shares, and % change in heavy rain and snow."""
    days = flagged.filter((F.col("is_abnormal") == 0) & (F.col("oc_count") > 0) & F.col("fleet_oc_count").isNotNull())
    days = days.withColumns({"fleet": F.col("fleet_oc_count").cast("double"),
                             "retail": (F.col("oc_count") - F.col("fleet_oc_count")).cast("double"),
                             "total": F.col("oc_count").cast("double")})
    calm, rain, snow = F.col("severity") == 0, _is("has_heavy_rain"), _is("has_snow")
    aggs = []
    for ch in ("fleet", "retail", "total"):
        aggs += [F.avg(F.when(calm, F.col(ch))).alias(f"{ch}_n"), F.avg(F.when(rain, F.col(ch))).alias(f"{ch}_r"),
                 F.avg(F.when(snow, F.col(ch))).alias(f"{ch}_s")]
    wide = days.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(ch).alias("channel"), F.col(f"{ch}_n").alias("normal_mean"), F.col(f"{ch}_r").alias("_r"),
                 F.col(f"{ch}_s").alias("_s"), F.col("total_n").alias("_t"))
        for ch in ("fleet", "retail", "total")]))
    long = wide.select(rows.alias("r")).select("r.*")

    def pct(x: str) -> Column:
        return F.try_divide(100.0 * (F.col(x) - F.col("normal_mean")), F.col("normal_mean"))

    return long.select("channel", "normal_mean", F.try_divide(F.col("normal_mean"), F.col("_t")).alias("share"),
                       pct("_r").alias("heavy_rain_pct"), pct("_s").alias("snow_pct"))


# Poisson(1) cumulative probabilities P(K <= k) for k = 0..8; a uniform draw
# below the k-th value draws weight k (and 9 beyond the last).
_POISSON1_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                 0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253,
                 0.9999988747974149]


# Blocks that a group's rows are dealt to for the bootstrap. The interval's width is off by about 1/sqrt(2 * blocks), 1%.
BOOTSTRAP_BLOCKS = 4096


def _replicate_sums_fn(group: str, n_boot: int, chunk: int = 1024):
    """Build a self-contained mapInPandas function turning blocks of rows into per-replicate partial sums.

    Each block carries its row count, its sum and a 64-bit hash of its number
    and the seed; replicate b mixes the hash with b through the SplitMix64
    finaliser into a uniform draw and a Poisson(1) weight, so weights depend
    only on (group, block, replicate, seed). A partition emits, per group,
    n_boot rows of (weighted count, weighted sum); Spark adds them up across
    partitions.
    """
    cdf = list(_POISSON1_CDF)

    def run(batches):
        import numpy as np
        import pandas as pd

        cdf_a = np.asarray(cdf)
        reps = (np.arange(1, n_boot + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None, :]
        acc: dict = {}
        for pdf in batches:
            for g, sub in pdf.groupby(group, sort=False, dropna=False):
                h = sub["_h"].to_numpy(dtype=np.int64).view(np.uint64)
                n, x = sub["_n"].to_numpy(dtype=np.float64), sub["_x"].to_numpy(dtype=np.float64)
                sw, swx = acc.setdefault(g, (np.zeros(n_boot), np.zeros(n_boot)))
                for i in range(0, len(h), chunk):
                    with np.errstate(over="ignore"):
                        z = h[i:i + chunk, None] + reps
                        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
                        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
                        z = z ^ (z >> np.uint64(31))
                    u = (z >> np.uint64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)
                    w = np.searchsorted(cdf_a, u, side="right").astype(np.float64)
                    sw += n[i:i + chunk] @ w
                    swx += x[i:i + chunk] @ w
        for g, (sw, swx) in acc.items():
            yield pd.DataFrame({group: [g] * n_boot, "_b": np.arange(1, n_boot + 1, dtype=np.int64),
                                "_sw": sw, "_swx": swx})

    return run


def bootstrap_mean_ci(df: DataFrame, group: str, value: str, row_key: Sequence[str], n_boot: int = 2000,
                      alpha: float = 0.05, seed: int = 42, min_finite: int = 50) -> DataFrame:
    """Percentile bootstrap CI of the mean per group, as a Poisson bootstrap.

    A hash of the row key deals each group's rows to a fixed number of blocks,
    and one aggregation adds up each block. Replicates then draw a Poisson(1)
    weight for each block, not for each row: their cost doesn't grow with the
    table. Rows meet in blocks at random, so block sums vary as the rows do.
    Draws do not depend on partitioning or row order. Groups with fewer than
    `min_finite` values get NULL bounds.
    """
    x = F.col(value)
    rows = df.filter(x.isNotNull() & ~F.isnan(x)).select(
        F.col(group), x.cast("double").alias(value),
        F.pmod(F.xxhash64(*[F.col(k) for k in row_key]), F.lit(BOOTSTRAP_BLOCKS)).alias("_block"))
    gtype = rows.schema[group].dataType.simpleString()
    blocks = rows.groupBy(group, "_block").agg(F.count("*").alias("_n"), F.sum(value).alias("_x")) \
        .withColumn("_h", F.xxhash64(group, "_block", F.lit(seed)))
    partial = blocks.mapInPandas(_replicate_sums_fn(group, n_boot),
                               f"{group} {gtype}, _b long, _sw double, _swx double")
    means = (partial.groupBy(group, "_b").agg(F.sum("_sw").alias("_sw"), F.sum("_swx").alias("_swx"))
             .withColumn("_mean", F.try_divide(F.col("_swx"), F.col("_sw"))))
    ci = means.groupBy(group).agg(
        F.percentile("_mean", F.lit(alpha / 2)).alias("ci_low"),
        F.percentile("_mean", F.lit(1 - alpha / 2)).alias("ci_high"))
    counts = blocks.groupBy(group).agg(F.sum("_n").alias("_n_finite"))
    out = counts.join(ci, group, "left")
    ok = F.col("_n_finite") >= min_finite
    return out.select(group, F.when(ok, F.col("ci_low")).alias("ci_low"), F.when(ok, F.col("ci_high")).alias("ci_high"))


def store_level_impact(panel: DataFrame, baseline: str = SIDE_BASELINE, target: str = "oc_count") -> DataFrame:
    """Per condition: the mean over stores of each store's mean % against its own clear days.

    The reference level is the store's mean on baseline-condition days in the
    same calendar month, else over all its baseline days; rows without a
    positive reference drop. The CI is normal across stores.
    """
    rows = panel.filter(F.col(target) > 0)
    y = F.col(target).cast("double")
    base = F.col("condition") == baseline
    by_month = Window.partitionBy("store_id", F.month("invoice_date"))
    by_store = Window.partitionBy("store_id")
    ref = F.coalesce(F.avg(F.when(base, y)).over(by_month), F.avg(F.when(base, y)).over(by_store))
    rows = rows.withColumn("_ref", ref).filter(F.col("_ref").isNotNull() & (F.col("_ref") > 0))
    rows = rows.withColumn("_pct", 100.0 * (y - F.col("_ref")) / F.col("_ref"))
    per_store = rows.groupBy("store_id", "condition").agg(F.avg("_pct").alias("store_pct"))
    agg = per_store.groupBy("condition").agg(
        F.count(F.lit(1)).alias("n_stores"), F.avg("store_pct").alias("mean_pct"),
        F.stddev_samp("store_pct").alias("_s"))
    lo, hi = normal_ci("mean_pct", "_s", "n_stores")
    direction = (F.when(hi < 0, "negative impact").when(lo > 0, "positive impact").otherwise("trend"))
    headline = F.when((F.abs(F.col("mean_pct")) >= 1) & (F.col("condition") != baseline), "YES").otherwise("NO")
    return agg.select("condition", F.col("n_stores").cast("bigint"), "mean_pct", lo.alias("ci_low"),
                      hi.alias("ci_high"), direction.alias("direction"), headline.alias("headline"))


def impact_headline(effects: DataFrame) -> DataFrame:
    """Strongest harmful and helpful conditions among headline rows; ties to the first name."""
    yes = effects.filter(F.col("headline") == "YES")
    neg = yes.filter(F.col("mean_pct") < 0).withColumn("direction", F.lit("negative")) \
        .withColumn("_o", F.col("mean_pct"))
    pos = yes.filter(F.col("mean_pct") > 0).withColumn("direction", F.lit("positive")) \
        .withColumn("_o", -F.col("mean_pct"))
    both = neg.unionByName(pos)
    pick = F.row_number().over(Window.partitionBy("direction").orderBy("_o", "condition"))
    return (both.withColumn("_r", pick).filter(F.col("_r") == 1)
            .select("direction", "condition", "mean_pct", "ci_low", "ci_high"))
