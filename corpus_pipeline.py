"""Corpus preparation: quality rules, toxicity, near duplicates, packing.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` writes
each result as Parquet and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormpanel.llm import near_duplicates, packing, quality, toxicity
from stormpanel.llm.frames import read_table, written
from stormpanel.llm.tokens import tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def civil_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the landed labels, doesn't call toxic."""
    scored = toxicity.score_documents(docs, toxicity.landed_model(spark, data_dir))
    return scored.where("score < 0.5").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces in training windows."""
    return packing.pack_documents(docs, tokenizer_path(packing.TOKENIZER_FILE), packing.END_OF_DOCUMENT)


STAGES = [("quality rules", good_documents), ("toxicity", civil_documents), ("near duplicates", distinct_documents),
          ("packing", packed_windows)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents; the last stage's result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
