"""A study over one folder of landed tables: shared, lazily built lineage.

Each property builds its DataFrame once per study object, so a report that
needs the panel twice (say for abnormal days and for lags) reuses one plan
and Spark reuses the exchanges between its branches.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormpanel.functions.calendar import add_holiday_flags, calendar_risk, us_federal_holidays
from stormpanel.functions.weather import bucket_columns, side_condition_columns
from stormpanel.operators import effects, features, forecast, panel, profiles
from stormpanel.sources.tables import read_raw
from stormpanel.storage import cut_lineage


class Study:
    """Lazily derived tables over the raw tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str, train_end: str = effects.TRAIN_END,
                 holiday_years: tuple[int, int] = (2018, 2022)):
        self.spark = spark
        self.data_dir = data_dir
        self.train_end = train_end
        self.holiday_years = holiday_years
        self._raw: dict[str, DataFrame] = {}

    def materialize(self, *names: str) -> "Study":
        """Checkpoint shared tables (say `flagged`) before several reports branch from them.

        Later properties built on a materialised table read it instead of
        recomputing its lineage.
        """
        for name in names:
            self.__dict__[name] = cut_lineage(getattr(self, name))
        return self

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.data_dir, name)
        return self._raw[name]

    # -- ingest ------------------------------------------------------------
    @cached_property
    def stores(self) -> DataFrame:
        return self.raw("store_master")

    @cached_property
    def facts(self) -> DataFrame:
        """Deduplicated facts: the latest load of each (store, day)."""
        return panel.latest_facts(self.raw("store_daily"))

    @cached_property
    def weather(self) -> DataFrame:
        """Deduplicated daily weather per (store, day)."""
        return panel.latest_weather(self.raw("store_weather"))

    @cached_property
    def joined(self) -> DataFrame:
        """Facts joined to stores and weather, before imputation."""
        return panel.build_panel(self.facts, self.stores, self.weather, "left")

    @cached_property
    def panel(self) -> DataFrame:
        """The production panel: imputed weather, flags and severity."""
        return panel.add_weather_flags(panel.impute_weather(self.joined))

    @cached_property
    def holidays(self) -> DataFrame:
        return us_federal_holidays(self.spark, *self.holiday_years)

    # -- effects -----------------------------------------------------------
    @cached_property
    def flagged(self) -> DataFrame:
        """Panel with abnormal-day flags, storm lags and next-day flags, all on the full panel."""
        out = effects.flag_abnormal(self.panel, self.holidays, self.train_end)
        return features.add_storm_aftermath(out)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean, normalised days: the basis of every effect table."""
        return effects.normalize_clean_days(self.flagged, self.train_end)

    @cached_property
    def effect_table(self) -> DataFrame:
        return effects.impact_table(self.clean)

    @cached_property
    def store_history(self) -> DataFrame:
        return effects.store_history(self.flagged)

    # -- profiles ----------------------------------------------------------
    @cached_property
    def baselines(self) -> DataFrame:
        return profiles.trend_baseline(self.facts)

    @cached_property
    def typical(self) -> DataFrame:
        return profiles.typical_demand(self.stores, self.facts, self.baselines, year=2022)

    @cached_property
    def peers(self) -> DataFrame:
        return profiles.peer_demand(self.panel)

    @cached_property
    def sensitivity(self) -> DataFrame:
        return profiles.weather_sensitivity(self.panel)

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.store_profiles(self.stores, self.facts, self.sensitivity, self.baselines)

    # -- labels on the un-imputed panel -----------------------------------------
    @cached_property
    def bucketed(self) -> DataFrame:
        """Panel rows with bucketed-generation weather buckets and severity labels (weather not imputed)."""
        return self.joined.withColumns(bucket_columns())

    @cached_property
    def side_labelled(self) -> DataFrame:
        return self.joined.withColumns(side_condition_columns())

    # -- stand-in forecasts -------------------------------------------------------
    def seasonal(self, train_before: str = "2022-01-01", score_year: int = 2022, target: str = "oc_count",
                 out: str = "pred") -> DataFrame:
        """Model-free weekday-mean forecast of `score_year` rows, fitted on rows before `train_before`."""
        train = self.facts.filter(F.col("invoice_date") < F.lit(train_before).cast("date"))
        score = self.facts.filter(F.year("invoice_date") == score_year)
        return forecast.seasonal_baseline(train, score, target, out)

    def with_calendar_risk(self, df: DataFrame) -> DataFrame:
        out = add_holiday_flags(df, self.holidays)
        return out.withColumn("p_abnormal", calendar_risk())
