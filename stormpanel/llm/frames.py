"""Helpers that several corpus jobs share: table reads, shared folders and positions in a global order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.storage import run_dir

# Pandas frames built from Arrow batches can hold many long texts; tasks work through them in slices of about this
# many characters, so that memory follows the longest text and not the batch.
SLICE_CHARS = 50000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed table `name`, by any path Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet into a new shared folder and read back: later steps never recompute it."""
    path = f"{run_dir(df.sparkSession, job)}/{job}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(texts: Iterable[str | None], slice_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about `slice_chars` characters."""
    part: list[str] = []
    chars = 0
    for text in texts:
        part.append(text or "")
        chars += len(part[-1])
        if chars >= slice_chars:
            yield part
            part, chars = [], 0
    if part:
        yield part


def in_global_order(df: DataFrame, *order: str) -> DataFrame:
    """Rows range-partitioned and sorted by `order`, nulls first.

    The scan's row number breaks ties, so that one repeated key spreads over
    several partitions. Task numbers of the next step then follow the order.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*(F.col(c).asc_nulls_first() for c in order), F.col("_tie")]
    return tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")


def task_number() -> int:
    """Number of the running task's partition."""
    return TaskContext.get().partitionId()


def offsets(totals: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Sum of all earlier partitions' totals, by partition number."""
    before, out = 0, {}
    for part, total in sorted(totals):
        out[part] = before
        before += total
    return out


def empty_like(columns: dict[str, str]) -> pd.DataFrame:
    """An empty frame with typed columns."""
    return pd.DataFrame({c: pd.Series(dtype=t) for c, t in columns.items()})
