"""Data-quality checks and table maintenance, one function per report taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormpanel.operators import quality, served
from stormpanel.plans.study import Study
from stormpanel.sources.landed import ingest_weather_files
from stormpanel.sources.tables import write_table
from stormpanel.storage import run_dir

SPAN = ("2018-01-01", "2023-12-31")


def facts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row profiling the landed facts: size, stores, dates, duplicates, negatives, orphans, missing shares."""
    s = Study(spark, data_dir)
    return quality.profile_facts(s.raw("store_daily"), s.stores)


def facts_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the fact rules: unique store-day, non-negative counts, fleet ≤ OC ≤ invoices."""
    s = Study(spark, data_dir)
    return quality.audit_facts(s.raw("store_daily"), s.facts)


def weather_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's weather coverage of 2018-2023 and its missing days."""
    s = Study(spark, data_dir)
    days = ingest_weather_files(s.raw("store_weather")).select("store_id", "weather_date")
    return quality.weather_continuity(days, *SPAN)


def calendar_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store × every day of 2018-2023, gaps explicit with NULL counts."""
    s = Study(spark, data_dir)
    return quality.densify(s.stores, s.facts, *SPAN)


def store_selection(spark: SparkSession, data_dir: str, n: int = 50, attribute: str | None = None,
                    values=None) -> DataFrame:
    """The first n stores by id among stores with coordinates and facts, optionally filtered."""
    s = Study(spark, data_dir)
    return quality.select_stores(s.stores, s.raw("store_daily"), n, attribute, values)


def store_sample(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 42) -> DataFrame:
    """Every fact row of a seeded sample of whole stores."""
    return quality.sample_stores(Study(spark, data_dir).raw("store_daily"), n, seed)


def time_split(spark: SparkSession, data_dir: str, cutoff: str = "2022-01-01") -> DataFrame:
    """Training and validation sides of the deduplicated facts at a cutoff, failing on an empty side."""
    _, _, summary = quality.time_split(Study(spark, data_dir).facts, cutoff)
    return summary.select("side", F.col("n_rows").cast("bigint"), F.col("n_stores").cast("bigint"), "first_date",
                          "last_date")


def weather_refresh(spark: SparkSession, data_dir: str, pull_boundary: str = "2024-01-01") -> DataFrame:
    """Status per eligible store of an incremental weather load; the refreshed table is written aside."""
    s = Study(spark, data_dir)
    w = ingest_weather_files(s.raw("store_weather"))
    boundary = F.lit(pull_boundary).cast("timestamp_ntz")
    held, incoming = w.filter(F.col("fetched_at") < boundary), w.filter(F.col("fetched_at") >= boundary)
    eligible = (s.stores.filter(F.col("store_latitude").isNotNull() & F.col("store_longitude").isNotNull())
                .join(s.raw("store_daily").select("store_id"), "store_id", "left_semi"))
    status, table = quality.refresh_weather(held, incoming, eligible)
    write_table(table, os.path.join(run_dir(spark, "weather_refresh"), "store_weather_refreshed"))
    return status


def facts_upsert_merge(spark: SparkSession, data_dir: str, batch_days: int = 366) -> DataFrame:
    """Upsert all landed facts, in load-date batches, into a persistent table under the shared folder."""
    s = Study(spark, data_dir)
    path = os.path.join(run_dir(spark, "facts_upsert_merge"), "curated_facts")
    return quality.upsert_facts(spark, s.raw("store_daily"), path, batch_days=batch_days)


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per rule in the log of served predictions; offending predictions are written to a quarantine table."""
    path = os.path.join(run_dir(spark, "prediction_audit"), "quarantine")
    write_table(served.offending_predictions(Study(spark, data_dir).raw("served_predictions")), path)
    return served.count_violations(spark.read.parquet(path))


def forecast_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly error and interval coverage of served predictions against the facts that landed later, per store."""
    s = Study(spark, data_dir)
    return served.weekly_drift(s.raw("served_predictions"), s.facts)
