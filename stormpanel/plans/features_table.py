"""The model feature table: one row per store-day with calendar, weather, lag, profile and interaction features.

Features only use information available before the day: lags, trailing
statistics, the calendar, the day's weather (observed in training, forecast
when serving) and store profiles fitted on training years. None uses the
day's own counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormpanel.functions.calendar import add_holiday_flags, calendar_columns, calendar_risk, dow
from stormpanel.functions.weather import bucket_columns
from stormpanel.operators import features, ml, profiles
from stormpanel.operators.effects import one_row_join
from stormpanel.operators.layout import join_requests
from stormpanel.plans.study import Study
from stormpanel.storage import cut_lineage

KEY = ["store_id", "invoice_date"]

CALENDAR = ["dow", "month", "year", "day_of_year", "week_of_year", "quarter", "is_weekend", "is_monday", "is_friday",
            "is_saturday", "thanksgiving_window", "christmas_window", "newyear_window", "july4_window",
            "laborday_window", "memday_window", "is_holiday", "is_day_before_holiday", "is_day_after_holiday",
            "calendar_risk"]
WEATHER = ["tavg", "tmin", "tmax", "prcp", "snow", "wspd", "temp_range", "is_freezing", "is_very_cold", "is_cold",
           "is_comfortable", "is_hot", "is_extreme_heat", "has_rain", "has_heavy_rain", "has_snow", "has_heavy_snow",
           "has_high_wind", "severity"]
WEATHER_MEMORY = ["heavy_rain_lag1", "heavy_rain_lag2", "heavy_rain_lag3", "heavy_snow_lag1", "heavy_snow_lag2",
                  "heavy_snow_lag3", "severity_lag1", "severity_lag2", "severity_lag3", "severity_3day",
                  "post_heavy_snow", "post_heavy_rain",
                  "days_since_heavy_rain", "days_since_heavy_snow", "tavg_anom_30"]
DEMAND_LAGS = ["oc_lag1", "oc_lag7", "oc_lag14", "oc_lag28", "inv_lag1", "inv_lag7", "fleet_lag1", "fleet_lag7",
               "oc_roll7", "oc_roll14", "oc_roll28", "oc_std7", "oc_ratio_lag1", "fleet_ratio_lag1",
               "oc_per_bay_lag1", "time_index"]
STORE = ["baseline", "dow_mean", "growth", "volatility", "growth_raw", "store_mean", "vs_area", "vs_market", "fleet_dependency",
         "rain_sensitivity", "snow_sensitivity", "bays", "log_bays", "is_peak_day", "capacity_pressure",
         "sunday_closed", "tz_code", "closed_today", "market_id_code", "region_id_code", "area_id_code",
         "time_zone_code_code"]
INTERACTIONS = [o for o, _, _ in features.PRODUCTION_INTERACTIONS]

# Next-day model inputs (lags allowed) and lag-free forward inputs (any day ahead).
NEXT_DAY_FEATURES = CALENDAR + WEATHER + WEATHER_MEMORY + DEMAND_LAGS + STORE + INTERACTIONS
# Day-of-year and ISO week let trees memorise single years; the forward model keeps coarser seasonality.
FORWARD_FEATURES = ([c for c in CALENDAR if c not in ("day_of_year", "week_of_year")] + WEATHER + STORE
                    + ["typical_oc"] + INTERACTIONS)

# Inputs derived from the weather measures, for ablation studies.
WEATHER_DERIVED = set(WEATHER + WEATHER_MEMORY) | {o for o, a, b in features.PRODUCTION_INTERACTIONS
                                                   if a in WEATHER or b in WEATHER} | {
    "rain_bucket_code", "snow_bucket_code", "heat_bucket_code", "cold_bucket_code"}

CATEGORIES = ["market_id", "region_id", "area_id", "time_zone_code"]


def store_features(s: Study, train_end: str) -> DataFrame:
    """Per store and weekday: baseline, growth, volatility, peers and sensitivities fitted on training rows."""
    end = F.lit(train_end).cast("date")
    facts = s.facts.filter(F.col("invoice_date") <= end)
    panel = s.panel.filter(F.col("invoice_date") <= end)
    base = profiles.trend_baseline(facts)
    vol = profiles.volatility_growth(facts)
    peers = profiles.peer_demand(panel).select("store_id", "store_mean", "vs_area", "vs_market", "fleet_dependency")
    sens = profiles.weather_sensitivity(panel)
    dow_mean = (facts.filter(F.col("oc_count").isNotNull()).groupBy("store_id", dow("invoice_date").alias("dow"))
                .agg(F.avg("oc_count").alias("dow_mean")))
    grid = s.stores.select("store_id").distinct().withColumn("dow", F.explode(F.sequence(F.lit(0), F.lit(6))))
    out = (grid.join(base, ["store_id", "dow"], "left").join(vol, ["store_id", "dow"], "left")
           .join(dow_mean, ["store_id", "dow"], "left").join(peers, "store_id", "left").join(sens, "store_id", "left"))
    growth = profiles.store_growth(facts).select("store_id", profiles.clipped_growth(F.col("growth_raw"))
                                                 .alias("_g"), F.col("growth_raw").alias("_gr"))
    out = out.join(growth, "store_id", "left").withColumns({
        "growth": F.coalesce("growth", "_g"), "growth_raw": F.coalesce("growth_raw", "_gr")}).drop("_g", "_gr")
    return out


def store_static(s: Study, train_before: str) -> DataFrame:
    """Store attributes, capacity and category codes (codes fitted on stores with training facts)."""
    trained = s.stores.join(s.raw("store_daily").filter(F.col("invoice_date") < F.lit(train_before).cast("date"))
                            .select("store_id").distinct(), "store_id", "left_semi")
    ranked, unseen = ml.fit_category_codes(trained, CATEGORIES)
    st = ml.add_category_codes(s.stores, ranked, unseen, CATEGORIES)
    fill = s.stores.agg(F.median(F.col("bay_count").cast("double")).alias("_bays_med"))
    return one_row_join(st, fill, "left")


def add_store_day_features(rows: DataFrame, store_dow: DataFrame, static: DataFrame, holidays: DataFrame,
                           d: str = "invoice_date", row_id: str | None = None) -> DataFrame:
    """Calendar, holiday, store attribute, profile and interaction features for any store-day rows.

    Rows of a request log, where one store may draw a large share, name the column that tells requests apart.
    """
    def with_store(frame: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
        return join_requests(frame, table, on, row_id=row_id) if row_id else frame.join(table, on, "left")

    out = rows.withColumns({k: v for k, v in calendar_columns(d).items() if k not in rows.columns})
    out = add_holiday_flags(out, holidays, d).withColumn("calendar_risk", calendar_risk(d=d))
    keep = ["store_id", "market_id_code", "region_id_code", "area_id_code", "time_zone_code_code", "_bays_med",
            "bay_count", "closed_day_description", "time_zone_code", "market_id", "region_id"]
    st = static.select(*keep)
    drop = [c for c in ["bay_count", "closed_day_description", "time_zone_code", "market_id", "region_id"]
            if c in out.columns]
    out = with_store(out.drop(*drop), st, ["store_id"])
    out = features.add_store_attributes(out)
    out = features.add_capacity(out, F.col("_bays_med")).drop("_bays_med")
    out = with_store(out.withColumn("_dow", dow(d)), store_dow.withColumnRenamed("dow", "_dow"), ["store_id", "_dow"]).drop("_dow")
    return features.add_interactions(out)


def feature_table(s: Study, train_end: str = "2022-12-31") -> DataFrame:
    """The production feature table over the whole panel, with profiles fitted through `train_end`."""
    p = s.flagged.drop("is_holiday", "is_day_before_holiday", "is_day_after_holiday")
    p = features.add_lags(p, {"oc_count": [1, 7, 14, 28], "invoice_count": [1, 7], "fleet_oc_count": [1, 7]},
                          names={"oc_count": "oc", "invoice_count": "inv", "fleet_oc_count": "fleet"})
    p = features.add_rolling(p, std={7: 3})
    p = features.add_time_index(p)
    p = features.add_temperature_anomaly(p)
    p = p.withColumns({"days_since_heavy_rain": features.days_since("has_heavy_rain"),
                       "days_since_heavy_snow": features.days_since("has_heavy_snow")})
    mix = features.add_service_mix(p.select(*KEY, "oc_count", "invoice_count", "fleet_oc_count", "bay_count"))
    p = p.join(mix.select(*KEY, "oc_ratio", "fleet_ratio", "oc_per_bay"), KEY, "left")
    p = features.add_lags(p, {"oc_ratio": [1], "fleet_ratio": [1], "oc_per_bay": [1]})
    p = cut_lineage(p.withColumns(bucket_columns()))
    next_day = F.lit(train_end).cast("date")
    store_dow = cut_lineage(store_features(s, train_end))
    static = cut_lineage(store_static(s, _day_after(train_end)))
    out = add_store_day_features(p, store_dow, static, s.holidays)
    return out.withColumn("typical_oc", F.col("baseline")).withColumn("_train", F.col("invoice_date") <= next_day)


def _day_after(day: str) -> str:
    import datetime as dt
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
