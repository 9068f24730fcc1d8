"""Physical layout helpers: store partitioning and size-checked broadcasts.

The daily panel is partitioned by `store_id` once. A store's series holds at
most one row per calendar day, so partitions stay bounded however many
stores there are, and every later store window (lags, rolling means,
store × month medians, store × dow × month cells) reuses that one exchange:
hash partitioning on `store_id` satisfies any clustering that includes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormpanel.storage import cut_lineage

STORE = "store_id"
# Parts into which requests are dealt before they meet a store table too large to broadcast.
REQUEST_PARTS = 32

# Largest dimension, in rows, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def by_store(df: DataFrame, key: str = STORE) -> DataFrame:
    """Hash-partition by store so that joins and windows on store reuse one exchange."""
    return df.repartition(key)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast `df` only after checking it has at most `max_rows` rows.

    The frame is checkpointed first, so the row count and the later join read
    the same materialised rows instead of computing the frame twice. Beyond
    the bound it is returned unbroadcast and Spark plans a shuffle join,
    which adaptive execution may split where one key is hot.
    """
    done = cut_lineage(df)
    n = done.limit(max_rows + 1).count()
    return F.broadcast(done) if n <= max_rows else done


def join_requests(requests: DataFrame, table: DataFrame, on: str | list[str], how: str = "left", within: Column | None = None,
                  row_id: str = "request_id", max_rows: int | None = None) -> DataFrame:
    """Join requests to a table keyed by store, although one store may draw a large share of all requests.

    A small table is broadcast. Otherwise requests are dealt into parts by a hash of their id and every part gets a copy of
    the table's rows, so that no task holds all requests of a store. `within` is a further condition on columns of both.
    """
    keys, max_rows = [on] if isinstance(on, str) else list(on), MAX_BROADCAST_ROWS if max_rows is None else max_rows
    table = cut_lineage(table.withColumnsRenamed({k: f"_on_{k}" for k in keys}))
    match = reduce(Column.__and__, [F.col(k) == F.col(f"_on_{k}") for k in keys], F.lit(True) if within is None else within)
    if table.limit(max_rows + 1).count() <= max_rows:
        table = F.broadcast(table)
    else:
        table = table.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(REQUEST_PARTS - 1).cast("long"))))
        requests = requests.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(REQUEST_PARTS)))
        match = match & (F.col("_part") == F.col("_copy"))
    return requests.join(table, match, how).drop("_part", "_copy", *(f"_on_{k}" for k in keys))
