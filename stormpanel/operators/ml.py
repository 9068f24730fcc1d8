"""Model fitting on Spark: category codes, feature assembly, fits and model bundles.

Training data never leaves the cluster. The only values brought to the
driver are model parameters: category labels and imputation medians.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormpanel.operators.boosting import BoostSettings, QuantileTrees, fit_quantile_trees
from stormpanel.operators.effects import one_row_join
from stormpanel.operators.layout import broadcast_if_small
from stormpanel.storage import cut_lineage, read_text, write_text


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
                     .alias("p")).select("p.*").distinct()


def fit_category_codes(trained_stores: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Training codes: (column_name, value, code) in string sort order, and the unseen code per column.

    The unseen code is the number of training values, so NULL and new values
    get a code of their own instead of sharing one with a real value.

    Values are sorted in range partitions. A value's code is its place among
    its column's values there plus those in earlier partitions, so a column
    with many values spreads over tasks.
    """
    train = cut_lineage(_long_values(trained_stores, cols).filter(F.col("value").isNotNull())
                        .repartitionByRange("column_name", "value").sortWithinPartitions("column_name", "value")
                        .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)  # the id's upper bits are the partition's number, the lower ones count its rows
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition and each column that begins in it: small enough to broadcast.
    starts = train.groupBy("column_name", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = train.withColumn("_part", part).join(F.broadcast(starts), ["column_name", "_part"]).select(
        "column_name", "value", (F.col("_at") - F.col("_first") + F.col("_before")).cast("int").alias("code"))
    unseen = train.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("unseen_code"))
    return ranked, unseen


def category_code_table(trained_stores: DataFrame, all_stores: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Codes for every distinct value of `all_stores` (NULL included) under the training coding."""
    ranked, unseen = fit_category_codes(trained_stores, cols)
    allv = _long_values(all_stores, cols).join(ranked, ["column_name", "value"], "left") \
        .join(unseen, "column_name", "left")
    return allv.select("column_name", "value",
                       F.coalesce("code", "unseen_code", F.lit(0)).cast("int").alias("code"))


def add_category_codes(df: DataFrame, ranked: DataFrame, unseen: DataFrame, cols: Sequence[str],
                       suffix: str = "_code") -> DataFrame:
    """Add `<col><suffix>` codes; NULL and unseen values get the column's unseen code.

    Code tables have one row per distinct category value; they are broadcast
    after a size check.
    """
    out = df
    for c in cols:
        m = broadcast_if_small(ranked.filter(F.col("column_name") == c)
                               .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        u = unseen.filter(F.col("column_name") == c).select(F.col("unseen_code").alias(f"_u_{c}"))
        out = out.withColumn(f"_v_{c}", F.col(c).cast("string")).join(m, f"_v_{c}", "left")
        out = one_row_join(out, u, "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_c_{c}"), F.col(f"_u_{c}"), F.lit(0))
                             .cast("double")).drop(f"_v_{c}", f"_c_{c}", f"_u_{c}")
    return out


def fit_medians(train: DataFrame, features: Sequence[str], accuracy: int = 10000) -> dict[str, float]:
    """Training medians of every input (NaN counts as missing; an all-missing input gets 0).

    One aggregation computes all of them; only one number per input returns
    to the driver.
    """
    aggs = [F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), 0.5, accuracy)
            .alias(f"m{i}") for i, c in enumerate(features)]
    row = train.agg(*aggs).collect()[0]
    return {c: (float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0) for i, c in enumerate(features)}


def vectorize(df: DataFrame, features: Sequence[str], medians: dict[str, float], out: str = "features") -> DataFrame:
    """Fill missing inputs with training medians and assemble a dense feature vector."""
    filled = df.withColumns({f"_f_{c}": F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                                   F.lit(float(medians.get(c, 0.0)))) for c in features})
    asm = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out, handleInvalid="keep")
    return asm.transform(filled).drop(*[f"_f_{c}" for c in features])


def ridge(alpha: float = 1.0, n_rows: int = 1, label: str = "label", y_std: float = 1.0) -> LinearRegression:
    """Ridge on unscaled inputs: MLlib scales its L2 term by the label's std and the row count."""
    return LinearRegression(featuresCol="features", labelCol=label, predictionCol="pred", elasticNetParam=0.0,
                            regParam=alpha * y_std / max(n_rows, 1), standardization=False, solver="normal")


def forest(trees: int = 400, min_rows: int = 2, depth: int = 8, seed: int = 42, label: str = "label"):
    """Regression forest on the assembled feature vector."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="pred", numTrees=trees,
                                 minInstancesPerNode=min_rows, maxDepth=depth, seed=seed, subsamplingRate=1.0,
                                 featureSubsetStrategy="onethird")


@dataclass(frozen=True)
class BoostedMean:
    """Squared-loss boosting of `label` with a given number of rounds, the first of them a whole tree."""

    features: Sequence[str]
    label: str
    rounds: int
    settings: BoostSettings

    def fit(self, rows: DataFrame) -> QuantileTrees:
        """The model that adds a column `pred`; rows without a label are left out."""
        return fit_quantile_trees(rows, self.features, self.label, {"pred": None}, rounds={"pred": self.rounds}, settings=self.settings)


def boosted(features: Sequence[str], label: str, rate: float = 0.05, rounds: int = 60, depth: int = 6, min_rows: int = 20,
            seed: int = 42) -> BoostedMean:
    """Gradient-boosted trees for the mean of a label; missing inputs need no filling."""
    return BoostedMean(features, label, rounds, BoostSettings(rate=rate, first_rate=1.0, depth=depth, least_rows=min_rows, input_share=1.0,
                                                             seed=seed))


class ModelBundle:
    """Fitted models with their feature lists, encoders, target and training end date, saved as one folder.

    The folder may lie in any store that Spark reaches.
    """

    def __init__(self, models: dict, features: dict[str, list[str]], target: str, train_end: str,
                 encoders: dict[str, dict] | None = None, extra: dict | None = None):
        self.models, self.features, self.target, self.train_end = models, features, target, train_end
        self.encoders = encoders or {}
        self.extra = extra or {}

    def save(self, spark: SparkSession, path: str) -> str:
        """Write every model and the manifest into the new folder `path`."""
        kinds = {}
        for name, m in self.models.items():
            if isinstance(m, QuantileTrees):
                m.save(spark, f"{path}/models/{name}")
                kinds[name] = "quantile_trees"
            else:
                m.write().overwrite().save(f"{path}/models/{name}")
                kinds[name] = type(m).__module__ + "." + type(m).__name__
        manifest = {"target": self.target, "train_end": self.train_end, "features": self.features,
                    "models": kinds, "encoders": self.encoders, "extra": self.extra}
        write_text(spark, f"{path}/manifest", json.dumps(manifest, indent=2, sort_keys=True))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        """The bundle that `save` wrote."""
        man = json.loads(read_text(spark, f"{path}/manifest"))
        models = {}
        for name, kind in man["models"].items():
            if kind == "quantile_trees":
                models[name] = QuantileTrees.load(spark, f"{path}/models/{name}")
            else:
                module, cls_name = kind.rsplit(".", 1)
                models[name] = getattr(importlib.import_module(module), cls_name).load(f"{path}/models/{name}")
        return cls(models, man["features"], man["target"], man["train_end"], man["encoders"], man.get("extra"))
