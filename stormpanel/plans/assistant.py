"""Chat assistant reports, one function per report taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormpanel.functions.weather import serving_class_columns
from stormpanel.operators import text
from stormpanel.plans.study import Study
from stormpanel.sources.landed import parse_forecast_payloads


def chat_store_routing(spark: SparkSession, data_dir: str, default_store: int = text.DEFAULT_STORE) -> DataFrame:
    """Per conversation: the latest user message, the store it mentions, and the store to route to."""
    s = Study(spark, data_dir)
    return text.route_conversations(s.raw("chat_messages"), s.stores, default_store)


def store_briefing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One briefing per store with facts, using its latest landed forecast for the daily lines."""
    s = Study(spark, data_dir).materialize("flagged")
    rows, _ = parse_forecast_payloads(s.raw("forecast_payloads"))
    days = text.latest_fetch_days(rows).withColumn("label", serving_class_columns()["label"])
    return text.store_briefings(s.profiles, s.store_history, days)
