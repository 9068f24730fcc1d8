"""Model datasets from a list of feature names.

A name is a column of the panel, a store attribute, one of the derived
columns below, or a lag or trailing mean of any of these: `<base>_lag_<n>`
and `<base>_rollmean_<n>`, counted in rows of the store's series. All names
of a request are compiled into one projection over one store window, however
many there are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormpanel.functions.calendar import calendar_columns
from stormpanel.functions.weather import bucket_columns
from stormpanel.operators import features
from stormpanel.operators.effects import one_row_join

_MEMORY = re.compile(r"(?P<base>\w+)_(?P<kind>lag|rollmean)_(?P<rows>[1-9]\d*)")
# Bucketed flags that stand as inputs of their own.
FLAGS = {"heavy_rain": "rain_bucket = 'rain_heavy'", "heavy_snow": "snow_bucket = 'snow_heavy'",
         "extreme_heat": "heat_bucket = 'heat_extreme'", "extreme_cold": "cold_bucket = 'cold_vcold'", "freezing": "tmin <= 0"}


class UnknownFeatureError(ValueError):
    """A requested feature name is neither a column nor a lag or trailing mean of one."""


def base_columns(panel: DataFrame) -> DataFrame:
    """The panel with every derived column that a feature name may start from."""
    rows = panel.withColumns({k: v for k, v in {**calendar_columns(), **bucket_columns()}.items() if k not in panel.columns})
    rows = one_row_join(rows, rows.agg(F.median(F.col("bay_count").cast("double")).alias("_bays")))
    rows = features.add_bucketed_interactions(features.add_capacity(features.add_store_attributes(rows), F.col("_bays")))
    return rows.drop("_bays").withColumns({
        "rain_mm": F.col("prcp"), "snow_cm": F.col("snow"), "temp_range": F.col("tmax") - F.col("tmin"),
        "non_fleet_oc": F.col("oc_count") - F.col("fleet_oc_count"), "bay_count_log": F.log1p("bay_count"),
        "is_closed_day": F.col("closed_today"), "holiday_season": F.month("invoice_date").isin(11, 12).cast("int"),
        **{name: F.coalesce(F.expr(test).cast("int"), F.lit(0)) for name, test in FLAGS.items()}})


def compile_features(names: Sequence[str], columns: Sequence[str]) -> dict[str, Column]:
    """An expression for each name; all lags and trailing means share the store window."""
    found: dict[str, Column] = {}
    unknown = []
    for name in names:
        memory = _MEMORY.fullmatch(name)
        if name in columns:
            found[name] = F.col(name)
        elif memory and memory["base"] in columns:
            n = int(memory["rows"])
            found[name] = F.lag(memory["base"], n).over(features.store_window()) if memory["kind"] == "lag" \
                else features.trailing_mean(memory["base"], n, 1)
        else:
            unknown.append(name)
    if unknown:
        raise UnknownFeatureError(f"unknown feature names: {unknown}")
    return found


def build_dataset(panel: DataFrame, names: Sequence[str], n_stores: int | None = None, selectors: dict | None = None,
                  keep: Sequence[str] = ("store_id", "invoice_date", "invoice_count", "oc_count", "fleet_oc_count")) -> DataFrame:
    """Keys, counts and the named features of every store-day, for all stores or a selection.

    `selectors` maps store columns to a value or a list of values; of the stores that match, the `n_stores` with the
    smallest ids stay. Stores are chosen before any window runs.
    """
    rows = panel
    for column, wanted in (selectors or {}).items():
        values = list(wanted) if isinstance(wanted, (list, tuple, set)) else [wanted]
        rows = rows.filter(F.col(column).isin(values))
    if n_stores is not None:
        chosen = rows.select("store_id").distinct().orderBy("store_id").limit(n_stores)
        rows = rows.join(F.broadcast(chosen), "store_id", "left_semi")  # n_stores ids
    rows = base_columns(rows)
    return rows.select(*keep, *(c.alias(n) for n, c in compile_features(names, rows.columns).items() if n not in keep))
