"""Store baselines and profiles: weekday baselines, growth, peers, weather sensitivity and listings.

All of these aggregate the panel per store (or store × weekday × month) and
stay DataFrames; they reach the rows that need them through joins on the
store key, which the store partitioning keeps co-located.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import DAY_NAMES, dow

GROWTH_CLIP = (0.85, 1.05)


def _year_is(year: int) -> Column:
    return F.year("invoice_date") == year


def store_growth(facts: DataFrame, base_year: int = 2021, prior_year: int = 2019, target: str = "oc_count") -> DataFrame:
    """Per store: mean demand in the base and prior years and their raw ratio (NULL if undefined)."""
    y = F.col(target).cast("double")
    g = facts.groupBy("store_id").agg(
        F.avg(F.when(_year_is(base_year), y)).alias("base_mean"),
        F.avg(F.when(_year_is(prior_year), y)).alias("prior_mean"))
    return g.withColumn("growth_raw", F.try_divide(F.col("base_mean"), F.nullif(F.col("prior_mean"), F.lit(0.0))))


def clipped_growth(raw: Column, lo: float = GROWTH_CLIP[0], hi: float = GROWTH_CLIP[1]) -> Column:
    """Growth clipped to [lo, hi]; 1 when undefined."""
    return F.when(raw.isNull(), 1.0).otherwise(F.least(F.greatest(raw, F.lit(lo)), F.lit(hi)))


def trend_baseline(facts: DataFrame, base_year: int = 2021, prior_year: int = 2019,
                   target: str = "oc_count") -> DataFrame:
    """Per store and weekday: base-year median demand × clipped growth.

    Returns store_id, dow, growth, baseline; only (store, weekday) pairs with
    a base-year row appear.
    """
    y = F.col(target)
    base = (facts.filter(_year_is(base_year) & y.isNotNull())
            .groupBy("store_id", dow("invoice_date").alias("dow"))
            .agg(F.median(y).alias("_base")))
    growth = store_growth(facts, base_year, prior_year, target).select(
        "store_id", clipped_growth(F.col("growth_raw")).alias("growth"))
    return base.join(growth, "store_id", "left").select(
        "store_id", "dow", "growth", (F.col("_base") * F.col("growth")).alias("baseline"))


def add_pct_vs(df: DataFrame, value: str, baseline: str, out: str) -> DataFrame:
    """Add `out` = 100 × (value − baseline) / baseline, NULL when the baseline is 0 or NULL."""
    return df.withColumn(out, F.try_divide(100.0 * (F.col(value) - F.col(baseline)), F.nullif(F.col(baseline),
                                                                                           F.lit(0.0))))


DEFAULT_TYPICAL_OC = 45.0


def typical_demand(stores: DataFrame, facts: DataFrame, baselines: DataFrame, year: int = 2022,
                   default: float = DEFAULT_TYPICAL_OC, target: str = "oc_count") -> DataFrame:
    """Typical demand for every store, weekday (0-6) and month (1-12) through a fallback chain.

    That year's store × weekday × month median, else the store's weekday
    baseline, else the mean of its weekday baselines, else `default`; `source`
    names the level used. The grid is generated per store with `explode`, so
    it is partitioned like the stores themselves.
    """
    y = F.col(target)
    month_med = (facts.filter((F.year("invoice_date") == year) & y.isNotNull())
                 .groupBy("store_id", dow("invoice_date").alias("dow"), F.month("invoice_date").alias("month"))
                 .agg(F.median(y).alias("_m")))
    store_mean = baselines.groupBy("store_id").agg(F.avg("baseline").alias("_s"))
    grid = (stores.select("store_id").distinct()
            .withColumn("dow", F.explode(F.sequence(F.lit(0), F.lit(6))))
            .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    out = (grid.join(month_med, ["store_id", "dow", "month"], "left")
           .join(baselines.select("store_id", "dow", F.col("baseline").alias("_w")), ["store_id", "dow"], "left")
           .join(store_mean, "store_id", "left"))
    return out.select(
        "store_id", F.col("dow").cast("int"), F.col("month").cast("int"),
        F.coalesce("_m", "_w", "_s", F.lit(float(default))).alias("typical_oc"),
        F.when(F.col("_m").isNotNull(), "month").when(F.col("_w").isNotNull(), "weekday")
        .when(F.col("_s").isNotNull(), "store").otherwise("default").alias("source"))


def peer_demand(panel: DataFrame, year: int = 2021, target: str = "oc_count") -> DataFrame:
    """Store mean against its area and market means in `year`, and its fleet dependency.

    Fleet dependency is the mean of daily fleet / OC ratios, skipping days
    with OC 0 or NULL fleet. Area and market means come from grouped
    aggregates joined back on the ids (one row per area or market).
    """
    rows = panel.filter((F.year("invoice_date") == year) & F.col(target).isNotNull())
    y = F.col(target).cast("double")
    area = rows.filter(F.col("area_id").isNotNull()).groupBy("area_id").agg(F.avg(y).alias("area_mean"))
    market = rows.filter(F.col("market_id").isNotNull()).groupBy("market_id").agg(F.avg(y).alias("market_mean"))
    ratio = F.try_divide(F.col("fleet_oc_count").cast("double"), F.nullif(F.col(target), F.lit(0)))
    per = rows.groupBy("store_id").agg(
        F.avg(y).alias("store_mean"), F.first("area_id", ignorenulls=True).alias("area_id"),
        F.first("market_id", ignorenulls=True).alias("market_id"), F.avg(ratio).alias("fleet_dependency"))
    out = per.join(area, "area_id", "left").join(market, "market_id", "left")

    def vs(m: str) -> Column:
        return F.try_divide(F.col("store_mean"), F.nullif(F.col(m), F.lit(0.0)))

    return out.select("store_id", "store_mean", "area_mean", "market_mean", vs("area_mean").alias("vs_area"),
                      vs("market_mean").alias("vs_market"), "fleet_dependency")


# Year weights for sensitivity ratios; any other year weighs 0.5.
SENSITIVITY_YEAR_WEIGHTS = {2018: 0.5, 2019: 0.7, 2020: 0.3, 2021: 1.0}


def year_weight(weights: dict[int, float] = SENSITIVITY_YEAR_WEIGHTS, other: float = 0.5) -> Column:
    """Weight of each row's year for the weighted sensitivity means."""
    w = F.lit(other)
    yr = F.year("invoice_date")
    for year, v in weights.items():
        w = F.when(yr == year, F.lit(v)).otherwise(w)
    return w


def weather_sensitivity(panel: DataFrame, weights: dict[int, float] = SENSITIVITY_YEAR_WEIGHTS,
                        target: str = "oc_count") -> DataFrame:
    """Per store: year-weighted demand on heavy-rain and any-snow days over that on severity-0 days."""
    rows = panel.filter(F.col(target).isNotNull())
    y = F.col(target).cast("double")
    w = year_weight(weights)

    def wmean(cond: Column) -> Column:
        return F.try_divide(F.sum(F.when(cond, w * y)), F.sum(F.when(cond, w)))

    agg = rows.groupBy("store_id").agg(
        wmean(F.col("has_heavy_rain") == 1).alias("_rain"), wmean(F.col("has_snow") == 1).alias("_snow"),
        wmean(F.col("severity") == 0).alias("_calm"))
    calm = F.nullif(F.col("_calm"), F.lit(0.0))
    return agg.select("store_id", F.try_divide(F.col("_rain"), calm).alias("rain_sensitivity"),
                      F.try_divide(F.col("_snow"), calm).alias("snow_sensitivity"))


def volatility_growth(facts: DataFrame, base_year: int = 2021, prior_year: int = 2019,
                      target: str = "oc_count") -> DataFrame:
    """Per store and weekday with base-year rows: sample std in the base year and unclipped growth."""
    y = F.col(target)
    vol = (facts.filter(_year_is(base_year) & y.isNotNull())
           .groupBy("store_id", dow("invoice_date").alias("dow"))
           .agg(F.stddev_samp(y).alias("volatility")))
    g = store_growth(facts, base_year, prior_year, target).select("store_id", "growth_raw")
    return vol.join(g, "store_id", "left").select("store_id", F.col("dow").cast("int"), "volatility", "growth_raw")


# Sensitivities used when a store has none: the network's typical ratios.
DEFAULT_RAIN_SENSITIVITY = 0.947
DEFAULT_SNOW_SENSITIVITY = 0.960


def store_profiles(stores: DataFrame, facts: DataFrame, sensitivity: DataFrame, baselines: DataFrame) -> DataFrame:
    """One listing row per store with facts: location, ids, weather impact % and weekday baselines."""
    has_facts = stores.join(facts.select("store_id").distinct(), "store_id", "left_semi")
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    dmap = (baselines.filter(F.col("baseline").isNotNull())
            .groupBy("store_id")
            .agg(F.map_from_entries(F.collect_list(F.struct(F.element_at(names, F.col("dow") + 1),
                                                            F.col("baseline")))).alias("dow_baselines")))
    out = has_facts.join(sensitivity, "store_id", "left").join(dmap, "store_id", "left")
    return out.select(
        "store_id", "store_city", "store_state", "market_id", "region_id",
        ((F.coalesce("rain_sensitivity", F.lit(DEFAULT_RAIN_SENSITIVITY)) - 1) * 100).alias("rain_impact_pct"),
        ((F.coalesce("snow_sensitivity", F.lit(DEFAULT_SNOW_SENSITIVITY)) - 1) * 100).alias("snow_impact_pct"),
        F.coalesce("dow_baselines", F.create_map().cast("map<string,double>")).alias("dow_baselines"))


def sensitivity_summary(profiles: DataFrame) -> DataFrame:
    """Network headline over store profiles: mean rain impact, extremes and stores losing over 5% and 10%."""
    x = F.col("rain_impact_pct")
    return profiles.agg(
        F.count(F.lit(1)).alias("n_stores"), F.avg(x).alias("mean_rain_impact"),
        F.min_by("store_id", F.struct(x, F.col("store_id"))).alias("most_sensitive_store"),
        F.min_by("store_id", F.struct(-x, F.col("store_id"))).alias("least_sensitive_store"),
        F.count_if(x < -5).cast("bigint").alias("stores_below_5"),
        F.count_if(x < -10).cast("bigint").alias("stores_below_10"))


def market_profiles(panel: DataFrame) -> DataFrame:
    """Per market: the state in most panel rows, sorted states, first five sorted cities, store count."""
    rows = panel.filter(F.col("market_id").isNotNull())
    state_rows = (rows.filter(F.col("store_state").isNotNull())
                  .groupBy("market_id", "store_state").agg(F.count(F.lit(1)).alias("_n")))
    top = (state_rows.withColumn("_r", F.row_number().over(
        Window.partitionBy("market_id").orderBy(F.desc("_n"), "store_state")))
           .filter(F.col("_r") == 1).select("market_id", F.col("store_state").alias("top_state")))
    agg = rows.groupBy("market_id").agg(
        F.array_sort(F.collect_set("store_state")).alias("states"),
        F.slice(F.array_sort(F.collect_set("store_city")), 1, 5).alias("cities"),
        F.count_distinct("store_id").alias("n_stores"))
    return agg.join(top, "market_id", "left").select("market_id", "top_state", "states", "cities", "n_stores")
