"""Toxicity scores from a counterfactually regularised linear classifier.

Training adds, for every labelled text that names a group of people, a copy in
which another group is named, and penalises the squared change in score. A
word can then not turn a text toxic by naming a group, whatever company it
kept in the labelled rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import read_table, written

# Terms of one line name groups that can stand for each other in a sentence.
IDENTITY_TERMS = [line.split() for line in """
women men
woman man
girls boys
muslims jews christians hindus buddhists atheists
muslim jewish christian hindu buddhist atheist
black white asian latino arab indigenous
gay lesbian straight bisexual transgender
immigrants refugees foreigners natives
disabled deaf blind autistic
frauen männer
muslime juden christen hindus
schwarze weiße asiaten
schwule lesben
ausländer flüchtlinge einheimische
femmes hommes
musulmans juifs chrétiens hindous
noirs blancs asiatiques arabes
immigrés réfugiés étrangers
mujeres hombres
musulmanes judíos cristianos hindúes
negros blancos asiáticos árabes
inmigrantes refugiados extranjeros
""".strip().splitlines()]
_SWAPS = {term: terms for terms in IDENTITY_TERMS for term in terms}
_MARKS = ".,;:!?\"'()[]{}<>*%&$#|-_/\\«»„“”’…"
# Beginnings of words stand beside the words, so that one labelled form speaks for its inflections.
PREFIXES = (5, 6)


@dataclass(frozen=True)
class Settings:
    """Bounds and weights of a fit."""

    sample_rows: int = 20_000  # labelled texts to learn from, about; larger label tables are sampled evenly
    features: int = 3_000
    least_texts: int = 3  # a feature must occur in so many labelled texts
    least_evidence: float = 10.0  # chi-square of a feature against the labels
    ridge: float = 5e-5
    counterfactual: float = 1.0
    steps: int = 300


def text_features(words: set[str]) -> set[str]:
    """A text's words and their beginnings."""
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIXES))


def text_words(text: str) -> set[str]:
    """Distinct lower-case words without marks at their ends."""
    return {w.strip(_MARKS) for w in set(text.lower().split())} - {""}


def swapped(words: set[str]) -> set[str]:
    """The words of the text's copy that names other groups; the same set if it names none."""
    out = set(words)
    for word in sorted(words & _SWAPS.keys()):
        others = [t for t in _SWAPS[word] if t not in words] or [t for t in _SWAPS[word] if t != word]
        out.discard(word)
        out.add(others[zlib.crc32(" ".join(sorted(words)).encode()) % len(others)])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights and an intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str) -> float:
        """Chance between 0 and 1 that the text is toxic."""
        weights = self.weights
        total = self.intercept + sum(weights[f] for f in text_features(text_words(text)) if f in weights)
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _fit_weights(texts: list[list[int]], labels: np.ndarray, swaps: list[tuple[list[int], list[int]]], count: int,
                 settings: Settings) -> tuple[np.ndarray, float]:
    """Logistic loss + ridge + squared score changes of the swapped copies, by Adam steps on all rows."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.fromiter((f for t in texts for f in t), np.int64, len(row))
    swap_row = np.repeat(np.arange(len(swaps)), [len(a) + len(b) for a, b in swaps])
    swap_column = np.fromiter((f for a, b in swaps for f in (*a, *b)), np.int64, len(swap_row))
    sign = np.fromiter((s for a, b in swaps for s in (*[1.0] * len(a), *[-1.0] * len(b))), float, len(swap_row))
    weights = np.zeros(count + 1)
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    mean, square = np.zeros(count + 1), np.zeros(count + 1)
    for step in range(1, settings.steps + 1 if count else 1):
        score = np.bincount(row, weights[column], len(texts)) + weights[-1]
        error = (1 / (1 + np.exp(-score)) - labels) / len(texts)
        change = np.bincount(swap_row, sign * weights[swap_column], len(swaps))
        gradient = np.append(np.bincount(column, error[row], count), error.sum())
        gradient[:-1] += settings.ridge * weights[:-1] + 2 * settings.counterfactual / max(1, len(swaps)) * \
            np.bincount(swap_column, sign * change[swap_row], count)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def sampled(rows: DataFrame, count: int) -> DataFrame:
    """About `count` of the rows, the same ones each time.

    They are drawn by a hash of all columns, so that copies of one text under different ids are drawn one by one.
    """
    share = min(1.0, count / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) < int(1_000_000 * share))


def fit_toxicity(labelled: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """Fit on `labelled` (text, toxic, and an id if there is one).

    Rows without a label are left out and null texts are empty. With no labels of one kind the model is a constant.
    What reaches the driver is bounded by the settings: the chosen features and their places in the sampled texts.
    """
    sample = written(sampled(labelled.where("toxic IS NOT NULL"), settings.sample_rows).select(
        F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic")), "labelled")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def count_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = Counter(), Counter()
            for text, toxic in zip(frame["text"], frame["toxic"], strict=True):
                found[toxic].update(text_features(text_words(text)))
            names = list(found[0] | found[1])
            yield pd.DataFrame({"feature": names, "clean": [found[0][f] for f in names],
                                "toxic": [found[1][f] for f in names]})

    clean, toxic = max(1, sizes.get(0, 0)), max(1, sizes.get(1, 0))
    total, seen = clean + toxic, F.col("clean") + F.col("toxic")
    expected = seen * toxic / total
    evidence = F.pow(F.col("toxic") - expected, 2) * total * total / \
        (F.greatest(seen * (total - seen), F.lit(1)) * (clean * toxic / total))
    identity = F.col("feature").isin(sorted(_SWAPS))
    chosen = sample.mapInPandas(count_features, "feature string, clean long, toxic long").groupBy("feature") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .where((seen >= settings.least_texts) & (evidence >= settings.least_evidence) | identity) \
        .orderBy(identity.desc(), evidence.desc(), "feature").limit(settings.features).select("feature").collect()
    places = {r["feature"]: i for i, r in enumerate(chosen)} if len(sizes) == 2 else {}

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def at(words: set[str]) -> list[int]:
            return sorted(places[f] for f in text_features(words) if f in places)

        for frame in frames:
            words = [text_words(t) for t in frame["text"]]
            found, others = [at(w) for w in words], [at(swapped(w)) for w in words]
            yield pd.DataFrame({"toxic": frame["toxic"], "features": found, "swapped": others})

    examples = sample.mapInPandas(locate, "toxic int, features array<int>, swapped array<int>").toPandas()
    texts = [list(x) for x in examples["features"]]
    swaps = [(sorted({*b} - {*a}), sorted({*a} - {*b})) for a, b in zip(texts, examples["swapped"], strict=True)]
    weights, intercept = _fit_weights(texts, examples["toxic"].to_numpy(float), [s for s in swaps if s[0] or s[1]],
                                      len(places), settings)
    return ToxicityModel(dict(zip(places, weights.tolist(), strict=True)), intercept)


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of `documents` in one `row` column, with the toxicity score of the whole text.

    Null and empty texts get the score of a text without known words.
    """
    score = F.pandas_udf(lambda texts: texts.map(lambda t: model.score(t or "")).astype(float), "double")
    return documents.select(F.struct(*documents.columns).alias("row"), score(F.coalesce("text", F.lit(""))).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: one in five, by its id; documents without an id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def landed_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model of the landed labels that aren't held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # The sample is drawn before texts are read: its size is bounded, and no other text moves.
    drawn = F.broadcast(sampled(labels, Settings().sample_rows))
    return fit_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text").join(drawn, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every landed document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(documents, landed_model(spark, data_dir)).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
