"""Hard negatives for training on pairs: the nearest vectors of another label, close to a positive but not above it.

Every positive of an anchor opens a window of allowed scores, and the windows overlap. Their upper limits cut the scores
into disjoint slots. Tasks keep the best k negatives of each slot, which combine over all rows; the slots from a
positive's limit downwards then hold its best k in order, so that one pass over the rows serves all windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stormpanel.llm.frames import read_table, written

# Anchors and other rows meet in blocks of about so many.
ANCHOR_BLOCK = 4096
ROW_BLOCK = 8192
# Anchors whose scores a task holds at once.
ANCHOR_SLICE = 128
FOUND = "anchor long, slot int, row long, vec_id long, score long"


def usable_vectors(vectors: DataFrame, label: str = "label") -> DataFrame:
    """Rows that can be compared: row (a number of their own), vec_id, label and the vector in whole 256ths.

    Left out are rows with a null id or label and vectors that are null or hold null or non-finite components.
    `label` is the expression that gives the label.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return vectors.where(F.col("embedding").isNotNull() & ~broken).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.expr(label).cast("long").alias("label"), steps.alias("vector")).where("vec_id IS NOT NULL AND label IS NOT NULL")


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest allowed scores; of equal ones the first."""
    at = np.flatnonzero(allowed)
    if len(at) <= k:
        return at
    found = scores[at]
    least = np.partition(found, -k)[-k]
    above = at[found > least]
    return np.append(above, at[found == least][:k - len(above)])


def _slot_bests(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows in each slot of each anchor: anchor, slot, row, vec_id, score.

    `anchors` have the upper limits of their slots in descending order; a score above the first has no slot. Rows of the
    anchor's label count if `same_label`, or else only those of other labels. Vectors of another length never meet.
    """
    def search(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values(["vec_id", "row"])  # of equal scores the first is the smallest id's
        parts = [pd.DataFrame({c: pd.Series(dtype="int64") for c in ("anchor", "slot", "row", "vec_id", "score")})]
        if len(asked) and len(others):
            matrix, label, row = np.stack(others["vector"]), others["label"].to_numpy(), others["row"].to_numpy()
            largest = np.abs(matrix).max(initial=0.0) * np.abs(np.stack(asked["vector"])).max(initial=0.0) * matrix.shape[1]
            kind = float if largest < 2**53 else np.int64  # floats multiply fast and are exact up to there
            matrix, ids = matrix.astype(kind), others["vec_id"].to_numpy()
            for i in range(0, len(asked), ANCHOR_SLICE):
                part = asked.iloc[i:i + ANCHOR_SLICE]
                scores = (np.stack(part["vector"]).astype(kind) @ matrix.T).astype(np.int64)
                for anchor, own, limits, score in zip(part["row"], part["label"], part["limits"], scores, strict=True):
                    allowed = (label == own) & (row != anchor) if same_label else label != own
                    for slot, limit in enumerate(limits):
                        inside = allowed & (score <= limit)
                        if slot + 1 < len(limits):
                            inside &= score > limits[slot + 1]
                        at = _best(score, inside, k)
                        parts.append(pd.DataFrame({"anchor": anchor, "slot": slot, "row": row[at], "vec_id": ids[at],
                                                   "score": score[at]}))
        return pd.concat(parts)

    found = anchors.groupBy("block", "part", "size").cogroup(rows.groupBy("block", "part", "size")).applyInPandas(search, FOUND)
    # Spark keeps only the first k of each slot on either side of the shuffle.
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        label: str = "label") -> DataFrame:
    """The best negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    Scores are inner products of the vectors in whole 256ths; equal ones are ordered by vec_id. An anchor (a row that
    meets `anchor`) has as positives the best other rows of its label. A positive's negatives are the best rows of other
    labels that score between `least_percent` of its score and its score. Pairs without any have no rows, and a repeated
    row is a row of its own. Scores must fit into 64 bits.
    """
    usable = written(usable_vectors(vectors, label).withColumn("size", F.size("vector")), "vectors")
    asked = usable.toDF(*usable.columns).where(anchor)  # columns of their own, for the join with `usable`
    blocks, parts = (max(1, -(-df.count() // n)) for df, n in ((asked, ANCHOR_BLOCK), (usable, ROW_BLOCK)))
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    rows = usable.withColumn("part", deal(parts)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", deal(blocks))
    open_end = F.array(F.lit(2**63 - 1))
    near = written(_slot_bests(asked.withColumn("limits", open_end).withColumn("part", every(parts)), rows, positives, True),
                   "positives")
    limits = near.groupBy("anchor").agg(F.sort_array(F.collect_set("score"), asc=False).alias("limits"))
    slots = asked.join(limits.withColumnRenamed("anchor", "row"), "row")
    far = _slot_bests(slots.withColumn("part", every(parts)), rows, negatives, False)
    # Slots are disjoint and sorted: what follows from a positive's slot on is its answer, best first.
    best = far.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "slot", F.col("place").alias("place"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))))
        .alias("best"))
    score = F.col("positive_score")
    suffix = F.slice(F.filter("best", lambda x: x["negative_score"] <= score), 1, negatives)
    inside = F.filter(suffix, lambda x: x["negative_score"] * 100 >= score * least_percent)
    ids = usable.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return near.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")) \
        .join(best, "anchor").join(ids, "anchor") \
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "found")) \
        .select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), "found.negative_id", "positive_score",
                "found.negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth landed embedding; one label in seven is moved on, as noise to be mined."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0",
                               label="CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END")
