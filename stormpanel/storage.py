"""Where jobs write their tables, checkpoints and model bundles.

Jobs write into the shared folder the cluster names in `spark.checkpoint.dir`.
Only a local-mode session without that setting gets a fresh folder of its
own, and the setting is then filled in so checkpoints land there too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local folder only in local mode."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="stormpanel-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared folder."""
    path = os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df):
    """Materialise `df` with a reliable checkpoint in the shared folder and return the checkpointed frame.

    Used at branch points of long plans: later steps read the written data
    instead of re-deriving it, and a lost executor recomputes nothing before
    the checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text, such as a model's parameters, as one file into a new folder that Spark reaches."""
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(text.split("\n"))], "at int, value string")
    lines.coalesce(1).sortWithinPartitions("at").select("value").write.text(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text that `write_text` wrote."""
    return "\n".join(r["value"] for r in spark.read.text(path).coalesce(1).collect())
