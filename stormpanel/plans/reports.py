"""Panel, effect and profile reports: one function per report, each taking (spark, data_dir).

Every report reads the landed tables in `data_dir` and returns a DataFrame
with a fixed schema; reports that persist a table write it under the
session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import add_holiday_flags, calendar_columns, calendar_risk, dow
from stormpanel.functions.stats import cut_right_closed
from stormpanel.functions.weather import prototype_flags
from stormpanel.operators import effects, evaluate, features, panel, profiles
from stormpanel.plans.study import Study
from stormpanel.sources.landed import ingest_weather_files
from stormpanel.sources.tables import write_table
from stormpanel.storage import cut_lineage, run_dir

KEY = ["store_id", "invoice_date"]
TEMPERATURE_EDGES = [-30, 0, 10, 20, 30, 50]


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str, partition_by=(), fmt="parquet") -> DataFrame:
    path = os.path.join(run_dir(spark, job), name)
    write_table(df, path, fmt, partition_by)
    return spark.read.parquet(path) if fmt == "parquet" else df


# -- ingest -------------------------------------------------------------------

def panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily panel, written as a table partitioned by year and read back."""
    s = Study(spark, data_dir)
    cols = [*KEY, "invoice_count", "oc_count", "fleet_oc_count", "market_id", "region_id", "bay_count",
            "tavg", "tmin", "tmax", "prcp", "snow", "wspd", "severity"]
    out = s.panel.select(*cols).withColumn("year", F.year("invoice_date"))
    back = _write_and_read(spark, out, "panel_build", "panel", partition_by=["year"])
    return back.select(*cols)


def weather_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed weather rows typed, with store ids from file names and NaN as NULL; nothing dropped."""
    s = Study(spark, data_dir)
    return ingest_weather_files(s.raw("store_weather"))


def daily_facts_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts collapsed per store-day by summing every row that shares the key."""
    return panel.summed_facts(Study(spark, data_dir).raw("store_daily"))


# -- calendar and weather columns --------------------------------------------------

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns and fixed holiday windows for every distinct store-day of the facts."""
    s = Study(spark, data_dir)
    days = s.raw("store_daily").select(*KEY).distinct()
    c = calendar_columns()
    names = ["dow", "day_name", "month", "year", "day_of_year", "week_of_year", "quarter", "is_weekend", "season",
             "thanksgiving_window", "christmas_window", "newyear_window", "july4_window", "laborday_window",
             "memday_window"]
    return days.select(*KEY, *[c[n].alias(n) for n in names])


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """US federal holiday, day-before and day-after flags for every distinct store-day."""
    s = Study(spark, data_dir)
    days = s.raw("store_daily").select(*KEY).distinct()
    return add_holiday_flags(days, s.holidays).select(
        *KEY, F.col("is_holiday").cast("int"), F.col("is_day_before_holiday").cast("int"),
        F.col("is_day_after_holiday").cast("int"))


def calendar_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abnormal-day risk from the calendar alone for every distinct store-day."""
    s = Study(spark, data_dir)
    days = s.raw("store_daily").select(*KEY).distinct()
    return add_holiday_flags(days, s.holidays).select(*KEY, calendar_risk().alias("p_abnormal"))


def weather_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production weather flags and the 0-4 severity score per panel day."""
    s = Study(spark, data_dir)
    names = ["is_freezing", "is_very_cold", "is_cold", "is_comfortable", "is_hot", "is_extreme_heat", "has_rain",
             "has_heavy_rain", "has_snow", "has_heavy_snow", "has_high_wind", "temp_range", "severity"]
    return s.panel.select(*KEY, *names)


def weather_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketed weather and the single severity label per panel day (weather not imputed)."""
    s = Study(spark, data_dir)
    return s.bucketed.select(*KEY, "rain_bucket", "snow_bucket", "heat_bucket", "cold_bucket", "severity_label")


def weather_condition_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-study condition label and prototype severe flag per panel day."""
    s = Study(spark, data_dir)
    return s.side_labelled.select(*KEY, "condition", "proto_severe")


def value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed bins of temperature, wind and daily volume per panel day."""
    s = Study(spark, data_dir)
    return s.panel.select(*KEY,
                          cut_right_closed("tavg", TEMPERATURE_EDGES).alias("temp_bin"),
                          cut_right_closed("wspd", [0, 5, 15, 30, 100]).alias("wind_bin"),
                          cut_right_closed("oc_count", evaluate.VOLUME_EDGES).alias("volume_bin"))


def service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil-change and fleet shares, retail oil changes, oil changes per bay and zero days."""
    s = Study(spark, data_dir)
    rows = s.facts.join(s.stores.select("store_id", "bay_count"), "store_id", "left")
    return features.add_service_mix(rows).select(*KEY, "oc_ratio", "fleet_ratio", "retail_oc", "oc_per_bay",
                                                 "is_zero_day")


def bucketed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme weather on weekends and under capacity pressure, and snow in frost, per panel day (weather not imputed)."""
    rows = Study(spark, data_dir).bucketed
    rows = effects.one_row_join(rows, rows.agg(F.median(F.col("bay_count").cast("double")).alias("_med")))
    rows = features.add_bucketed_interactions(features.add_capacity(rows, F.col("_med")))
    return rows.select(*KEY, "heavy_rain_weekend", "heavy_snow_weekend", "extreme_heat_weekend", "snow_freezing",
                       "heavy_rain_capacity", "heavy_snow_capacity", "freezing_capacity", "extreme_heat_capacity",
                       "extreme_cold_capacity")


def store_condition_effects_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regions react to the same weather: store-level condition effects averaged per region, with a normal CI."""
    s = Study(spark, data_dir)
    return effects.region_history(effects.store_condition_means(s.flagged), s.stores)


def store_attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunday-closed flag, time-zone code, closed-today flag and bay capacity features."""
    s = Study(spark, data_dir)
    rows = s.facts.join(s.stores, "store_id", "left")
    rows = features.add_store_attributes(rows)
    fill = rows.agg(F.median(F.col("bay_count").cast("double")).alias("_med"))
    rows = effects.one_row_join(rows, fill)
    rows = features.add_capacity(rows, F.col("_med"))
    return rows.select(*KEY, "sunday_closed", "tz_code", "closed_today", "bays", "log_bays", "is_peak_day",
                       "capacity_pressure")


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row lags of oil changes, invoices and fleet per store series, and each row's position."""
    s = Study(spark, data_dir)
    out = features.add_lags(s.facts, {"oc_count": [1, 7, 14, 28], "invoice_count": [1, 7], "fleet_oc_count": [1, 7]},
                            names={"oc_count": "oc", "invoice_count": "inv", "fleet_oc_count": "fleet"})
    out = features.add_time_index(out)
    return out.select(*KEY, "oc_lag1", "oc_lag7", "oc_lag14", "oc_lag28", "inv_lag1", "inv_lag7", "fleet_lag1",
                      "fleet_lag7", "time_index")


def rolling_demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing means and spread of oil changes over the previous 7, 14 and 28 rows."""
    s = Study(spark, data_dir)
    out = features.add_rolling(s.facts, std={7: 3})
    return out.select(*KEY, "oc_roll7", "oc_roll14", "oc_roll28", "oc_std7")


def storm_aftermath(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lagged storm flags, recent severity, post-storm and next-day indicators per panel day."""
    s = Study(spark, data_dir)
    out = features.add_storm_aftermath(s.panel)
    return out.select(*KEY, *[f"{b}_lag{k}" for b in ("heavy_rain", "heavy_snow", "severity") for k in (1, 2, 3)],
                      "severity_3day", "post_heavy_snow", "post_heavy_rain", "heavy_rain_next", "heavy_snow_next")


def days_since_storm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days since each store's last earlier heavy-rain and heavy-snow day."""
    s = Study(spark, data_dir)
    return s.panel.select(*KEY, features.days_since("has_heavy_rain").alias("days_since_heavy_rain"),
                          features.days_since("has_heavy_snow").alias("days_since_heavy_snow"))


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature departure from the trailing 30-row mean per store."""
    s = Study(spark, data_dir)
    return features.add_temperature_anomaly(s.panel).select(*KEY, "tavg_mean_30", "tavg_anom_30")


def warm_history_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """2023 rows with lags and trailing means warmed by 2022 history (earlier years unused)."""
    s = Study(spark, data_dir)
    hist = s.facts.filter(F.year("invoice_date") == 2022)
    new = s.facts.filter(F.year("invoice_date") == 2023)
    both = hist.unionByName(new)
    out = features.add_lags(both, {"oc_count": [1, 7, 28]}, names={"oc_count": "oc"})
    out = features.add_rolling(out, windows={7: 3, 28: 14})
    return out.filter(F.year("invoice_date") == 2023).select(*KEY, "oc_count", "oc_lag1", "oc_lag7", "oc_lag28",
                                                             "oc_roll7", "oc_roll28")


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather × market and region ids, fleet dependency and bays × weather per panel day."""
    s = Study(spark, data_dir)
    rows = s.panel.join(s.peers.select("store_id", "fleet_dependency"), "store_id", "left")
    out = features.add_interactions(rows)
    return out.select(*KEY, *[o for o, _, _ in features.PRODUCTION_INTERACTIONS])


# -- effects ---------------------------------------------------------------------

def weather_effect_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: network effect of 14 weather conditions with 95% CIs, written as a file and read back."""
    s = Study(spark, data_dir)
    path = os.path.join(run_dir(spark, "weather_effect_study"), "weather_effects")
    write_table(s.effect_table.coalesce(1), path, "parquet")
    table = spark.read.parquet(path)
    write_table(table, path + "_csv", "csv")
    return table


def abnormal_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-day, holiday and outlier flags and the abnormal-day score per panel day."""
    s = Study(spark, data_dir)
    return s.flagged.select(*KEY, "flag_zero", "flag_holiday", "flag_outlier", "is_abnormal", "p_abnormal")


def clean_day_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean store-days as percent deviation from their weekday-month-year mean."""
    s = Study(spark, data_dir)
    return s.clean.select(*KEY, "oc_count", "cell_mean", "pct_norm", "severity")


def store_condition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and weather condition: days, mean demand and % against calm days."""
    return Study(spark, data_dir).store_history


def market_rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-rain effect per market with a normal CI, ranked from most harmed."""
    s = Study(spark, data_dir)
    return effects.impact_by_group(s.clean, "market_id", F.col("has_heavy_rain") == 1, min_days=50)


def fleet_segment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-rain effect above versus below the 75th percentile of fleet dependency."""
    s = Study(spark, data_dir)
    return effects.segment_impact(s.clean, s.peers)


def snow_rebound_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised demand on the heavy-snow day and the three days after."""
    return effects.rebound_profile(Study(spark, data_dir).clean)


def pre_storm_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear days before a heavy rain or snow day against clear days before calm ones, with a t-test."""
    return effects.pre_storm_test(Study(spark, data_dir).clean)


def channel_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet, retail and total demand on calm days and their change in heavy rain and snow."""
    return effects.channel_impact(Study(spark, data_dir).flagged)


def bootstrap_impact(spark: SparkSession, data_dir: str, n_boot: int = 2000, min_normal: int = 1000) -> DataFrame:
    """Bucketed-label effects with Poisson-bootstrap CIs; fails with too few normal-weather rows."""
    s = Study(spark, data_dir)
    rows = s.bucketed.filter(F.col("oc_count") > 0)
    n_normal = rows.filter(F.col("severity_label") == "sev_normal").limit(min_normal).count()
    if n_normal < min_normal:
        raise ValueError(f"bootstrap needs {min_normal} normal-weather rows, found {n_normal}")
    y = F.col("oc_count").cast("double")
    normal = F.col("severity_label") == "sev_normal"
    cell = Window.partitionBy("store_id", dow("invoice_date"), F.month("invoice_date"))
    sdow = Window.partitionBy("store_id", dow("invoice_date"))
    rows = rows.withColumns({"_c1": F.avg(F.when(normal, y)).over(cell), "_c2": F.avg(F.when(normal, y)).over(sdow)})
    glob = rows.agg(F.avg(F.when(normal, y)).alias("_c3"))
    rows = effects.one_row_join(rows, glob)
    base = F.coalesce("_c1", "_c2", "_c3")
    # Written once: the statistics, the replicate sums and the size check all read these rows.
    rows = cut_lineage(rows.select(*KEY, "severity_label", (100.0 * (y - base) / base).alias("pct")))
    stats = rows.groupBy("severity_label").agg(F.count(F.lit(1)).alias("n"), F.avg("pct").alias("mean_pct"))
    ci = effects.bootstrap_mean_ci(rows, "severity_label", "pct", KEY, n_boot=n_boot)
    out = stats.join(ci, "severity_label", "left")
    sig = F.coalesce((F.col("ci_low") > 0) | (F.col("ci_high") < 0), F.lit(False))
    out = out.withColumn("significant", sig)
    anyw = out.agg(F.max(F.when(F.col("severity_label") != "sev_normal", F.col("significant").cast("int")))
                   .alias("_any"))
    out = effects.one_row_join(out, anyw)
    return out.select("severity_label", F.col("n").cast("bigint"), "mean_pct", "ci_low", "ci_high", "significant",
                      F.coalesce(F.col("_any") == 1, F.lit(False)).alias("any_significant"))


def store_level_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per condition, the mean over stores of each store's % against its clear days, with a CI."""
    return effects.store_level_impact(Study(spark, data_dir).side_labelled)


def impact_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest harmful and helpful headline conditions of the store-level study."""
    return effects.impact_headline(store_level_impact(spark, data_dir))


# -- profiles --------------------------------------------------------------------

def trend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row's store weekday baseline (2021 median × clipped growth) and % against it."""
    s = Study(spark, data_dir)
    rows = s.facts.withColumn("dow", dow("invoice_date")).join(s.baselines, ["store_id", "dow"], "left")
    g = profiles.store_growth(s.facts).select("store_id", profiles.clipped_growth(F.col("growth_raw")).alias("_g"))
    rows = rows.join(g, "store_id", "left").withColumn("growth", F.coalesce("growth", "_g"))
    rows = profiles.add_pct_vs(rows, "oc_count", "baseline", "pct_vs_baseline")
    return rows.select(*KEY, "dow", "growth", "baseline", "pct_vs_baseline")


def typical_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical oil changes per store, weekday and month through the fallback chain."""
    return Study(spark, data_dir).typical


def peer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's 2021 mean against its area and market, and its fleet dependency."""
    return Study(spark, data_dir).peers


def weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, year-weighted demand on heavy-rain and snow days over calm days."""
    return Study(spark, data_dir).sensitivity


def volatility_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store and weekday, 2021 volatility and the unclipped 2021/2019 growth."""
    return profiles.volatility_growth(Study(spark, data_dir).facts)


def store_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing row per store with facts: location, ids, weather impacts, weekday baselines."""
    return Study(spark, data_dir).profiles


def sensitivity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network headline of store rain sensitivity."""
    return profiles.sensitivity_summary(Study(spark, data_dir).profiles)


def market_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: the most common state, all states, five sample cities and the store count."""
    return profiles.market_profiles(Study(spark, data_dir).joined)


def network_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network totals and mean oil changes per day across reporting stores."""
    s = Study(spark, data_dir)
    return s.facts.groupBy("invoice_date").agg(
        F.count_distinct("store_id").alias("n_stores"), F.sum("oc_count").alias("total_oc"),
        F.sum("invoice_count").alias("total_invoices"), F.sum("fleet_oc_count").alias("total_fleet"),
        F.avg("oc_count").alias("mean_oc"))


def rain_weekend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily oil changes by weekend versus weekday and rain versus dry."""
    s = Study(spark, data_dir)
    rows = s.panel.filter(F.col("oc_count").isNotNull()).withColumns({
        "is_weekend": calendar_columns()["is_weekend"],
        "_wet": F.when(F.col("prcp") > 0, "rain").otherwise("dry")})
    return (rows.groupBy("is_weekend").pivot("_wet", ["dry", "rain"]).agg(F.avg("oc_count"))
            .select(F.col("is_weekend").cast("int"), F.col("dry").alias("mean_oc_dry"),
                    F.col("rain").alias("mean_oc_rain")))


def demand_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily invoices and oil changes by weekday, store, year, temperature range and rain, in one table."""
    values = {"dow": dow("invoice_date"), "store": F.col("store_id"), "year": F.year("invoice_date"),
              "temp_bin": cut_right_closed("tavg", TEMPERATURE_EDGES),
              "rain": F.when(F.col("prcp") > 0, 1).otherwise(0)}
    tags = F.array(*[F.struct(F.lit(k).alias("dimension"), v.cast("string").alias("value")) for k, v in values.items()])
    return (Study(spark, data_dir).panel.select("invoice_count", "oc_count", F.explode(tags).alias("_t"))
            .select("_t.*", "invoice_count", "oc_count").filter(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("invoice_count").alias("mean_invoices"),
                                               F.avg("oc_count").alias("mean_oc")))


DESCRIBE_COLUMNS = ["invoice_count", "oc_count", "fleet_oc_count", "tavg", "prcp", "snow", "wspd"]


def demand_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per column, computed as one aggregation over an unpivoted panel."""
    s = Study(spark, data_dir)
    oc = F.col("oc_count").cast("double")
    long = s.panel.select(oc.alias("_oc"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in DESCRIBE_COLUMNS]))
                          .alias("_p")).select("_oc", "_p.*")
    both = F.col("v").isNotNull() & F.col("_oc").isNotNull()
    v, oc_there = F.when(both, F.col("v")), F.when(both, F.col("_oc"))
    quartiles = evaluate.grouped_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75])
    found = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.try_divide(F.covar_pop(v, oc_there), F.nullif(F.stddev_pop(v) * F.stddev_pop(oc_there), F.lit(0.0)))
        .alias("corr_with_oc")).join(quartiles, "column_name", "left")
    q = F.col("quantiles")
    return found.select("column_name", "n", "mean", "std", "min", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"),
                        "max", "corr_with_oc")


# -- approximate statistics for very large inputs -------------------------------------

def approx_store_demand_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per store: exact count and approximate median and 90th percentile of daily oil changes.

    `percentile_approx` keeps a bounded sketch per store, so a store with very
    many days never needs all its values in one place; each returned value is
    one of the store's values with rank error at most n / accuracy.
    """
    s = Study(spark, data_dir)
    rows = s.facts.filter(F.col("oc_count").isNotNull())
    q = F.percentile_approx(F.col("oc_count").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "store_id", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"))


def approx_daily_store_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day of receipt: exact distinct requests and a HyperLogLog estimate of distinct stores asked about.

    The two are counted apart: in one aggregation Spark would hold a sketch for every request instead of every day.
    """
    s = Study(spark, data_dir)
    req = s.raw("forecast_requests").select(F.to_date("received_at").alias("day"), "request_id", "store_id")
    requests = req.select("day", "request_id").distinct().groupBy("day").agg(F.count("request_id").alias("n_requests"))
    reach = req.groupBy("day").agg(F.approx_count_distinct("store_id", rsd).alias("approx_stores"))
    return requests.unionByName(reach, allowMissingColumns=True).groupBy("day").agg(
        F.max("n_requests").alias("n_requests"), F.max("approx_stores").alias("approx_stores"))


def allstores_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs of the all-stores invoice model: simple weather flags, demand memory and weather carry-over.

    One row per store and day with facts and weather. Nothing comes from another store or from the day's own invoices.
    """
    s = Study(spark, data_dir)
    rows = s.facts.select(*KEY, "invoice_count").join(s.weather, KEY)
    simple = prototype_flags()
    names = {"is_rain": "rain_flag", "is_snow": "snow_flag", "is_freezing": "freeze_flag", "heavy_rain": "heavy_rain_flag",
             "heavy_snow": "heavy_snow_flag", "severe_weather": "severe_flag"}
    w = features.store_window()
    return rows.select(
        *KEY, "invoice_count", *(simple[old].cast("int").alias(new) for new, old in names.items()),
        (F.col("tmax") - F.col("tmin")).alias("temp_range"),
        *(F.lag("invoice_count", n).over(w).alias(f"inv_lag_{n}") for n in (1, 7, 14)),
        *(features.trailing_mean("invoice_count", n, least).alias(f"inv_roll{n}_mean") for n, least in ((7, 3), (14, 5), (28, 10))),
        *(F.lag(c, 1).over(w).alias(f"{c}_lag_1") for c in ("prcp", "snow", "tavg")),
        *(features.trailing_mean(c, 7, 3).alias(f"{c}_roll7_mean") for c in ("prcp", "snow", "tavg")))
