"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each table cuts random Gaussian projections into buckets of equal width. A
query visits the buckets around its own in order of estimated success: the
smaller the squared distance to the walls crossed, the likelier a neighbour
lies behind them. Candidates of all tables are ranked by exact cosine.
Buckets are compared in blocks inside tasks, so no row is made for a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import empty_like, read_table, written


@dataclass(frozen=True)
class Hashing:
    """Tables, projections in each, bucket width (for unit vectors) and buckets visited in each table."""

    tables: int = 6
    projections: int = 5
    width: float = 1.5
    probes: int = 40
    seed: int = 7


# Larger buckets are dealt to several tasks in blocks of about so many vectors.
BLOCK_ROWS = 4000
FOUND = {"query_id": "long", "vec_id": "long", "score": "double"}


def bucket_keys(vectors: np.ndarray, hashing: Hashing, probes: int) -> np.ndarray:
    """Keys of the `probes` likeliest buckets of each vector in each table: (vectors, tables * probes)."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng([hashing.seed, vectors.shape[1]])
    steps = np.array(list(product((-1, 0, 1), repeat=hashing.projections)))
    keys = []
    for table in range(hashing.tables):
        lines = random.normal(size=(vectors.shape[1], hashing.projections))
        place = unit @ lines / hashing.width + random.uniform(size=hashing.projections)
        own = np.floor(place)
        inside = place - own
        # Squared distance to the lower wall, to none, and to the upper wall.
        cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside)**2], axis=2)
        total = sum(cost[:, i, steps[:, i] + 1] for i in range(hashing.projections))
        order = np.argsort(total, axis=1, kind="stable")[:, :probes]
        buckets = own[:, None, :].astype(np.int64) + steps[order]
        key = np.full(buckets.shape[:2], table + 1000 * vectors.shape[1], np.int64)
        for i in range(hashing.projections):
            key = key * 1_000_003 + buckets[:, :, i]
        keys.append(key)
    return np.concatenate(keys, axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of rows that can be compared: one for each id, the smallest if an id repeats.

    Left out are null ids and vectors that are null, empty, all zero, or hold null or non-finite components.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken &
                         F.exists("embedding", lambda x: x != 0)) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _with_cells(vectors: DataFrame, hashing: Hashing, probes: int) -> DataFrame:
    """A row for each vector and bucket."""
    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, same in frame.groupby(frame["embedding"].map(len)):
                for start in range(0, len(same), 200):
                    part = same.iloc[start:start + 200]
                    keys = bucket_keys(np.stack(part["embedding"]).astype(float), hashing, probes)
                    yield part.loc[part.index.repeat(keys.shape[1])].assign(cell=keys.ravel())

    return vectors.mapInPandas(cells, "vec_id long, embedding array<double>, cell long")


def _nearest_in_blocks(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query among the vectors of the same cell and block."""
    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(asked):
            return empty_like({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"])
        norms = np.linalg.norm(rows, axis=1)
        unit, found = rows / norms[:, None], []
        for query, vector in zip(asked["vec_id"], asked["embedding"], strict=True):
            if len(vector) != rows.shape[1]:
                continue
            size = np.linalg.norm(vector)
            near = np.where(ids == query, -np.inf, unit @ (vector / size))
            least = np.partition(near, -k)[-k] if len(near) > k else -2.0
            # Equal vectors must tie exactly: scores are computed anew, row by row, for all that come near the k-th.
            close = np.flatnonzero(near >= max(least - 1e-9, -2.0))
            score = (rows[close] * vector).sum(axis=1) / (norms[close] * size)
            best = np.lexsort((ids[close], -score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][best], "score": score[best]}))
        return pd.concat(found) if found else empty_like({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return index.groupBy("cell", "block").cogroup(queries.groupBy("cell", "block")) \
        .applyInPandas(search, ", ".join(f"{c} {t}" for c, t in FOUND.items()))


def nearest_neighbours(vectors: DataFrame, query: str, k: int, hashing: Hashing = Hashing()) -> DataFrame:
    """The k nearest vectors (largest cosine, ties to the smaller id) found for each row that meets `query`.

    Returns query_id, rank from 1, vec_id and score. Queries whose buckets hold fewer than k others are compared with
    all vectors. Vectors of different lengths never meet.
    """
    usable = written(usable_vectors(vectors).withColumn("embedding", F.col("embedding").cast("array<double>")), "vectors")
    asked = usable.where(query)
    index = _with_cells(usable, hashing, 1)
    large = written(index.groupBy("cell").count().where(F.col("count") > BLOCK_ROWS)
                    .select("cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")), "large-cells")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = index.join(large, "cell", "left").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)).drop("blocks")
    probes = _with_cells(asked, hashing, hashing.probes).join(large, "cell", "left") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), (blocks - 1).cast("long")))).drop("blocks")
    found = written(_nearest_in_blocks(dealt, probes, k).groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
                    "found")
    few = written(asked.join(found.groupBy("query_id").count().where(F.col("count") >= k)
                             .withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"), "few-found")
    if not few.isEmpty():
        parts = max(1, usable.count() // BLOCK_ROWS)
        everywhere = few.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))) \
            .withColumn("cell", F.size("embedding"))
        whole = usable.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")) \
            .withColumn("cell", F.size("embedding"))
        found = found.unionByName(_nearest_in_blocks(whole, everywhere, k)).distinct()
    # A query has at most k rows from each bucket it visited.
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "near")) \
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth landed embedding among all others."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", 5)
