"""Contiguous shards of nearly equal byte size.

Rows are put in one global order; each partition's total size gives the sizes
before the next, so a row's global byte position needs no pass over all rows
in one task. Cutting the byte range at equal targets gives the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import in_global_order, offsets, read_table, task_number
from stormpanel.storage import cut_lineage

# What a row takes in a shard file besides its text.
ROW_OVERHEAD = 16


def balanced_shards(sizes: DataFrame, order: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard) to rows with a `size` column.

    Shards follow `order`, nulls first; repeated keys keep the table's order. A row lies in the shard that holds
    its middle byte, so a shard misses its target by less than one row at either end. With fewer rows than shards,
    or rows larger than a shard, some shards stay empty.
    """
    schema = sizes.schema.simpleString().removeprefix("struct<").removesuffix(">")

    def running(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = size = 0
        for frame in frames:
            total = frame["size"].cumsum()
            yield frame.assign(_part=task_number(), _row=range(rows, rows + len(frame)),
                               _before=size + total - frame["size"])
            rows, size = rows + len(frame), size + int(total.iloc[-1]) if len(frame) else size

    placed = cut_lineage(in_global_order(sizes, order)
                         .mapInPandas(running, f"{schema}, _part int, _row long, _before long"))
    totals = placed.groupBy("_part").agg(F.count("*").alias("rows"), F.sum("size").alias("size")).collect()
    total = sum(t["size"] for t in totals)
    starts = sizes.sparkSession.createDataFrame(
        [(part, before, row) for (part, before), row in zip(
            offsets((t["_part"], t["size"]) for t in totals).items(),
            offsets((t["_part"], t["rows"]) for t in totals).values(), strict=True)],
        "_part int, _size_before long, _rows_before long")
    # Decimal arithmetic: a byte position times the shard count can pass 64 bits.
    middle = (F.col("_size_before") + F.col("_before") + F.expr("size div 2")).cast("decimal(38,0)")
    rows = placed.join(F.broadcast(starts), "_part").withColumn(
        "shard", F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(total, 1))).cast("int"))) \
        .withColumn("_row", F.col("_rows_before") + F.col("_row"))
    first = rows.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row for each shard
    return rows.join(F.broadcast(first), "shard") \
        .select(*sizes.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and place in it, in document order, with shards of nearly equal bytes.

    A document takes its text's UTF-8 bytes (none if null) and ROW_OVERHEAD.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return balanced_shards(sizes, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
