"""Per store-day derived columns: service mix, store attributes, lags, rolling stats and storm memory.

Every window here is partitioned by store and ordered by date, and frames
count rows, not calendar days: after a gap, "lag 7" is the seventh earlier
row. Values never cross from one store into the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormpanel.functions.calendar import dow
from stormpanel.functions.weather import flag


def store_window(key: str = "store_id", order: str = "invoice_date") -> Window:
    """Window over one store's series, ordered by day."""
    return Window.partitionBy(key).orderBy(order)


def add_lags(df: DataFrame, spec: dict[str, Iterable[int]], fill=None, names: dict[str, str] | None = None,
             key: str = "store_id", order: str = "invoice_date") -> DataFrame:
    """Add `<name>_lag<k>` = the column k rows earlier in the store's series.

    `fill` replaces a missing earlier row (not a NULL value in that row).
    """
    w = store_window(key, order)
    names = names or {}
    cols = {}
    for col, lags in spec.items():
        base = names.get(col, col)
        for k in lags:
            cols[f"{base}_lag{k}"] = F.lag(col, k, fill).over(w) if fill is not None else F.lag(col, k).over(w)
    return df.withColumns(cols)


def trailing_mean(col: str, n: int, min_periods: int, key: str = "store_id", order: str = "invoice_date") -> Column:
    """Mean of the non-null values in the previous n rows (current excluded); NULL below `min_periods`."""
    f = store_window(key, order).rowsBetween(-n, -1)
    return F.when(F.count(col).over(f) >= min_periods, F.avg(col).over(f))


def trailing_std(col: str, n: int, min_periods: int, key: str = "store_id", order: str = "invoice_date") -> Column:
    """Sample std of the non-null values in the previous n rows; NULL below `min_periods`."""
    f = store_window(key, order).rowsBetween(-n, -1)
    return F.when(F.count(col).over(f) >= min_periods, F.stddev_samp(col).over(f))


# Production trailing windows of oil changes: (rows, minimum non-null values).
PRODUCTION_ROLLING = {7: 3, 14: 7, 28: 14}


def add_rolling(df: DataFrame, col: str = "oc_count", prefix: str = "oc",
                windows: dict[int, int] = PRODUCTION_ROLLING, std: dict[int, int] | None = None) -> DataFrame:
    """Trailing means `<prefix>_roll<n>` and optional sample stds `<prefix>_std<n>`."""
    cols = {f"{prefix}_roll{n}": trailing_mean(col, n, m) for n, m in windows.items()}
    for n, m in (std or {}).items():
        cols[f"{prefix}_std{n}"] = trailing_std(col, n, m)
    return df.withColumns(cols)


def add_time_index(df: DataFrame) -> DataFrame:
    """Zero-based position of the row in its store's series."""
    return df.withColumn("time_index", (F.row_number().over(store_window()) - 1).cast("int"))


def add_storm_aftermath(df: DataFrame) -> DataFrame:
    """Storm memory from production flags: lags 1-3 (0 when no earlier row), totals and post-storm flags.

    Also the next row's heavy-rain and heavy-snow flags (0 on the last row),
    taken on the full panel so that "tomorrow" is the next landed day, not the
    next day left after filtering.
    """
    w = store_window()
    cols: dict[str, Column] = {}
    for k in (1, 2, 3):
        cols[f"heavy_rain_lag{k}"] = F.lag("has_heavy_rain", k, 0).over(w)
        cols[f"heavy_snow_lag{k}"] = F.lag("has_heavy_snow", k, 0).over(w)
        cols[f"severity_lag{k}"] = F.lag("severity", k, 0).over(w)
        cols[f"rain_lag{k}"] = F.lag("has_rain", k, 0).over(w)
        cols[f"snow_lag{k}"] = F.lag("has_snow", k, 0).over(w)
    cols["heavy_rain_next"] = F.lead("has_heavy_rain", 1, 0).over(w)
    cols["heavy_snow_next"] = F.lead("has_heavy_snow", 1, 0).over(w)
    out = df.withColumns(cols)
    return out.withColumns({
        "severity_3day": (F.col("severity_lag1") + F.col("severity_lag2") + F.col("severity_lag3")).cast("int"),
        "post_heavy_snow": flag((F.col("has_heavy_snow") == 0)
                                & ((F.col("heavy_snow_lag1") == 1) | (F.col("heavy_snow_lag2") == 1))),
        "post_heavy_rain": flag((F.col("has_heavy_rain") == 0) & (F.col("heavy_rain_lag1") == 1)),
    })


def days_since(event: str, d: str = "invoice_date") -> Column:
    """Calendar days since the store's last strictly earlier row with the event; NULL if none."""
    f = store_window(order=d).rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col(event) == 1, F.col(d))).over(f)
    return F.datediff(F.col(d), last).cast("int")


def add_temperature_anomaly(df: DataFrame, n: int = 30, min_periods: int = 15) -> DataFrame:
    """tavg minus the mean of the previous n rows' tavg (NULL below `min_periods` values)."""
    out = df.withColumn(f"tavg_mean_{n}", trailing_mean("tavg", n, min_periods))
    return out.withColumn(f"tavg_anom_{n}", F.col("tavg") - F.col(f"tavg_mean_{n}"))


def add_service_mix(df: DataFrame) -> DataFrame:
    """OC share of invoices, fleet share of OC, retail OC, OC per bay (0 bays count as 1) and zero days."""
    bays = F.when(F.col("bay_count") == 0, F.lit(1)).otherwise(F.col("bay_count"))
    return df.withColumns({
        "oc_ratio": F.try_divide(F.col("oc_count").cast("double"), F.nullif(F.col("invoice_count"), F.lit(0))),
        "fleet_ratio": F.try_divide(F.col("fleet_oc_count").cast("double"), F.nullif(F.col("oc_count"), F.lit(0))),
        "retail_oc": F.col("oc_count") - F.col("fleet_oc_count"),
        "oc_per_bay": F.try_divide(F.col("oc_count").cast("double"), bays),
        "is_zero_day": flag(F.col("oc_count") == 0),
    })


# Time-zone codes, west-increasing; anything else is 0.
TIME_ZONE_CODES = {"EASTERN": 0, "CENTRAL": 1, "MOUNTAIN": 2, "PACIFIC": 3}


def add_store_attributes(df: DataFrame) -> DataFrame:
    """Sunday-closed flag, time-zone code and closed-today flag from store attributes.

    The Sunday flag and the zone code match exactly as landed; the closed-today
    flag compares the trimmed, lower-cased day name with the row's weekday.
    """
    tz = F.lit(0)
    for name, code in TIME_ZONE_CODES.items():
        tz = F.when(F.col("time_zone_code") == name, F.lit(code)).otherwise(tz)
    closed = F.lower(F.trim(F.col("closed_day_description")))
    return df.withColumns({
        "sunday_closed": flag(F.col("closed_day_description") == "Sunday"),
        "tz_code": tz.cast("int"),
        "closed_today": flag(closed == F.lower(F.date_format("invoice_date", "EEEE"))),
    })


def add_capacity(df: DataFrame, bays_fill: Column) -> DataFrame:
    """Bays (NULL filled with `bays_fill`), log1p(bays), Thu-Sat peak flag and peak / bays."""
    bays = F.coalesce(F.col("bay_count").cast("double"), bays_fill)
    wd = dow("invoice_date")
    return df.withColumns({
        "bays": bays,
        "log_bays": F.log1p(bays),
        "is_peak_day": flag(wd.between(3, 5)),
    }).withColumn("capacity_pressure", F.try_divide(F.col("is_peak_day").cast("double"),
                                                    F.nullif(F.col("bays"), F.lit(0.0))))


# Production interaction pairs: (output, left, right).
PRODUCTION_INTERACTIONS = [
    ("tavg_x_market", "tavg", "market_id"), ("prcp_x_market", "prcp", "market_id"),
    ("snow_x_market", "snow", "market_id"), ("severity_x_market", "severity", "market_id"),
    ("tavg_x_region", "tavg", "region_id"), ("prcp_x_region", "prcp", "region_id"),
    ("snow_x_region", "snow", "region_id"), ("severity_x_region", "severity", "region_id"),
    ("fleet_x_severity", "fleet_dependency", "severity"), ("fleet_x_heavy_snow", "fleet_dependency", "has_heavy_snow"),
    ("fleet_x_heavy_rain", "fleet_dependency", "has_heavy_rain"), ("bays_x_severity", "bay_count", "severity"),
]


def add_bucketed_interactions(df: DataFrame) -> DataFrame:
    """Extreme weather buckets on weekends and under capacity pressure, and snow in frost.

    A NULL capacity pressure gives NULL, whatever the flag.
    """
    flags = {"heavy_rain": F.col("rain_bucket") == "rain_heavy", "heavy_snow": F.col("snow_bucket") == "snow_heavy",
             "freezing": F.col("tmin") <= 0, "extreme_heat": F.col("heat_bucket") == "heat_extreme",
             "extreme_cold": F.col("cold_bucket") == "cold_vcold"}
    weekend = dow("invoice_date") >= 5
    return df.withColumns({
        **{f"{n}_weekend": flag(flags[n] & weekend) for n in ("heavy_rain", "heavy_snow", "extreme_heat")},
        "snow_freezing": F.coalesce("snow", F.lit(0.0)) * flag(flags["freezing"]),
        **{f"{n}_capacity": flag(x) * F.col("capacity_pressure") for n, x in flags.items()}})


def add_interactions(df: DataFrame, pairs: Sequence[tuple[str, str, str]] = PRODUCTION_INTERACTIONS) -> DataFrame:
    """Products of column pairs as doubles; a NULL factor gives NULL."""
    return df.withColumns({o: F.col(a).cast("double") * F.col(b).cast("double") for o, a, b in pairs})
