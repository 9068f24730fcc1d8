"""The daily store panel: deduplicated facts joined to stores and weather, imputed and flagged.

The panel is the central table: one row per (store, business day). It is
built lazily from the raw tables and partitioned by store, so every later
store window shares one exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import calendar_columns
from stormpanel.functions.weather import production_flags, severity_score
from stormpanel.operators.layout import by_store
from stormpanel.sources.landed import ingest_weather_files
from stormpanel.sources.schemas import WEATHER_MEASURES

KEY = ["store_id", "invoice_date"]
COUNTS = ["invoice_count", "oc_count", "fleet_oc_count"]
STORE_COLUMNS = ["store_city", "store_state", "store_zip", "store_latitude", "store_longitude", "bay_count",
                 "time_zone_code", "closed_day_description", "region_id", "market_id", "area_id",
                 "marketing_area_id"]


def latest_facts(raw_facts: DataFrame) -> DataFrame:
    """One fact row per (store, day): the version with the latest `loaded_at`.

    Late rows and corrections land with later load times, so the newest
    version wins; identical copies collapse. The facts are partitioned by
    store first, so the dedupe and every later store-level step reuse that
    partitioning.
    """
    f = by_store(raw_facts.select(*KEY, *COUNTS, "loaded_at"))
    latest = f.groupBy(*KEY).agg(F.max(F.struct("loaded_at", *COUNTS)).alias("_v"))
    return latest.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in COUNTS], F.col("_v.loaded_at").alias("loaded_at"))


def summed_facts(raw_facts: DataFrame) -> DataFrame:
    """One row per (store, day) with each count summed over all rows sharing the key.

    This is the older collapse rule: repeated identical rows are summed too,
    NULLs are skipped and a sum is NULL only if all values are NULL.
    """
    return raw_facts.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in COUNTS], F.count(F.lit(1)).alias("n_rows"))


def latest_weather(raw_weather: DataFrame) -> DataFrame:
    """Daily weather per (store, day) from the landed files: the latest pull wins.

    The store id falls back to the file name, the day is the date of `time`
    and NaN is NULL. Where two pulls cover a day the one fetched last is kept;
    ties fall to the file name and stamp, which identify copies.
    """
    w = ingest_weather_files(raw_weather).filter(F.col("store_id").isNotNull() & F.col("weather_date").isNotNull())
    w = by_store(w)
    latest = w.groupBy("store_id", F.col("weather_date").alias("invoice_date")).agg(
        F.max(F.struct("fetched_at", "source_file", *WEATHER_MEASURES)).alias("_v"))
    return latest.select("store_id", "invoice_date", *[F.col(f"_v.{m}").alias(m) for m in WEATHER_MEASURES])


def build_panel(facts: DataFrame, stores: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Join deduplicated facts to store attributes and to daily weather on (store, day).

    `how` applies to the weather join: `left` keeps facts without weather
    (with NULL measures), `inner` keeps only days with weather. Store
    attributes are always left-joined. All three inputs are partitioned by
    store, so both joins are co-partitioned and the output keeps the store
    partitioning.
    """
    s = by_store(stores.select("store_id", *STORE_COLUMNS))
    return facts.join(s, "store_id", "left").join(weather, KEY, how)


def impute_group_median(df: DataFrame, cols: Sequence[str], by: Sequence[str | F.Column]) -> DataFrame:
    """Fill NULLs with the exact median of the column over the group.

    The median averages the two middle values for even counts. The window is
    keyed by store plus a calendar part, which the store partitioning already
    satisfies, so no extra shuffle is added.
    """
    w = Window.partitionBy(*by)
    return df.withColumns({c: F.coalesce(F.col(c), F.median(F.col(c)).over(w)) for c in cols})


def impute_weather(panel: DataFrame) -> DataFrame:
    """Production imputation: store × calendar-month medians over all years, then 0 for rain, snow and wind."""
    out = impute_group_median(panel, WEATHER_MEASURES, ["store_id", F.month("invoice_date")])
    return out.fillna(0.0, subset=["prcp", "snow", "wspd"])


def fill_weather_defaults(df: DataFrame, wspd_default: float = 10.0) -> DataFrame:
    """Scoring defaults for missing weather: tavg 15, rain and snow 0, tmin/tmax = tavg ∓ 5.

    Wind defaults to 10 km/h when validating against history and 0 when
    serving live requests.
    """
    tavg = F.coalesce(F.col("tavg"), F.lit(15.0))
    return df.withColumns({
        "tavg": tavg,
        "tmin": F.coalesce(F.col("tmin"), tavg - 5.0),
        "tmax": F.coalesce(F.col("tmax"), tavg + 5.0),
        "prcp": F.coalesce(F.col("prcp"), F.lit(0.0)),
        "snow": F.coalesce(F.col("snow"), F.lit(0.0)),
        "wspd": F.coalesce(F.col("wspd"), F.lit(float(wspd_default))),
    })


def add_weather_flags(df: DataFrame, count_heat: bool = True) -> DataFrame:
    """Production weather flags, temperature range and the capped 0-4 severity."""
    out = df.withColumns(production_flags())
    return out.withColumn("severity", severity_score(count_heat=count_heat))


def add_calendar(df: DataFrame, d: str = "invoice_date") -> DataFrame:
    """Calendar parts, weekday flags, season and fixed holiday windows."""
    return df.withColumns(calendar_columns(d))


def production_panel(raw_facts: DataFrame, raw_stores: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """Deduplicated, joined, imputed and flagged panel; one row per landed (store, day)."""
    panel = build_panel(latest_facts(raw_facts), raw_stores, latest_weather(raw_weather), "left")
    return add_weather_flags(impute_weather(panel))
