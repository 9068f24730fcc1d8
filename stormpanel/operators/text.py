"""Chat routing and store briefing texts for the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormpanel.functions.calendar import DAY_NAMES
from stormpanel.operators.layout import broadcast_if_small

# A standalone store number: 5 or 6 ASCII digits with no letter, digit or
# underscore directly before or after.
STORE_MENTION = r"(?<![\p{L}\p{N}_])([0-9]{5,6})(?![\p{L}\p{N}_])"

DEFAULT_STORE = 57311


def mentioned_store(text: Column) -> Column:
    """The first standalone 5-6 digit number in the text, as a store id; NULL if none."""
    hit = F.regexp_extract(text, STORE_MENTION, 1)
    return F.when(hit != "", hit.cast("bigint"))


def route_conversations(messages: DataFrame, stores: DataFrame, default_store: int = DEFAULT_STORE) -> DataFrame:
    """Per conversation: the latest user message, the store it mentions, and the store to route to.

    Repeated identical rows count once. The latest user message is taken
    with `max_by` in one grouped aggregation per conversation.
    """
    msgs = messages.distinct()
    user = F.col("role") == "user"
    last = msgs.groupBy("conversation_id").agg(
        F.max_by(F.when(user, F.coalesce(F.col("content"), F.lit(""))),
                 F.when(user, F.col("turn"))).alias("last_user_text"))
    last = last.withColumn("last_user_text", F.coalesce("last_user_text", F.lit("")))
    last = last.withColumn("mentioned_id", mentioned_store(F.col("last_user_text")))
    known = broadcast_if_small(stores.select(F.col("store_id").alias("mentioned_id")).distinct()
                               .withColumn("_known", F.lit(True)))
    out = last.join(known, "mentioned_id", "left")
    routed = F.col("_known").isNotNull()
    return out.select("conversation_id", "last_user_text", "mentioned_id",
                      F.when(routed, F.col("mentioned_id")).otherwise(F.lit(default_store)).alias("store_id"),
                      routed.alias("routed"))


def _lines(df: DataFrame, key: str, order: Column, text: Column, name: str) -> DataFrame:
    """One array of text lines per key, ordered; bounded by the lines each key has."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order.alias("o"), text.alias("t"))))
                               .alias("_s")).select(key, F.transform("_s", lambda x: x["t"]).alias(name))


def store_briefings(profiles: DataFrame, history: DataFrame, forecast_days: DataFrame) -> DataFrame:
    """One briefing text per store: location, sensitivities, weekday baselines, history and forecast lines.

    `profiles` are store profiles, `history` the per-store condition history
    and `forecast_days` classified daily forecast rows (store_id,
    forecast_date, label, tavg, prcp, wspd) of the store's latest fetch.
    """
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    base = profiles.select("store_id", F.explode("dow_baselines").alias("day", "baseline"))
    base = base.withColumn("_d", F.array_position(names, F.col("day")))
    base_lines = _lines(base, "store_id", F.col("_d"),
                        F.format_string("  %s: %d OC", F.col("day"), F.bround("baseline", 0).cast("bigint")),
                        "baseline_lines")
    hist_lines = _lines(history.where("pct_vs_normal IS NOT NULL"), "store_id", F.col("condition"),
                        F.format_string("  %s: %+.1f%% (%d days)", F.col("condition"),
                                        F.col("pct_vs_normal"), F.col("n_days")),
                        "history_lines")
    fc_lines = _lines(forecast_days, "store_id", F.col("forecast_date"),
                      F.format_string("  %s %s: %s, %.1f°C, %.1f mm, wind %.1f km/h",
                                      F.date_format("forecast_date", "yyyy-MM-dd"),
                                      F.date_format("forecast_date", "EEEE"), F.col("label"), F.col("tavg"),
                                      F.col("prcp"), F.col("wspd")), "forecast_lines")
    out = profiles.join(base_lines, "store_id", "left").join(hist_lines, "store_id", "left") \
        .join(fc_lines, "store_id", "left")

    def block(title: str, lines: str) -> Column:
        return F.concat_ws("\n", F.lit(title), F.array_join(F.coalesce(F.col(lines), F.array().cast("array<string>")),
                                                            "\n"))

    text = F.concat_ws(
        "\n",
        F.format_string("Store %d, %s, %s", F.col("store_id"), F.coalesce(F.trim("store_city"), F.lit("?")),
                        F.coalesce(F.upper(F.trim("store_state")), F.lit("?"))),
        F.format_string("Rain impact: %+.1f%% on heavy rain days", F.col("rain_impact_pct")),
        F.format_string("Snow impact: %+.1f%% on snow days", F.col("snow_impact_pct")),
        block("Typical oil changes by weekday:", "baseline_lines"),
        block("Historical weather impact:", "history_lines"),
        block("Forecast:", "forecast_lines"),
    )
    return out.select("store_id", text.alias("briefing"),
                      F.size(F.coalesce("forecast_lines", F.array().cast("array<string>"))).alias("n_forecast_days"))


def latest_fetch_days(payload_rows: DataFrame) -> DataFrame:
    """Daily rows of each store's latest fetch (ties to the larger fetch id)."""
    latest = payload_rows.groupBy("store_id").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_l")) \
        .select("store_id", F.col("_l.fetch_id").alias("fetch_id"))
    return payload_rows.join(latest, ["store_id", "fetch_id"], "left_semi")
