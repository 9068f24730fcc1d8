"""Ranked search for whole texts over inverted lists of the documents, by BM25 in whole numbers.

Every task indexes its own documents, slice by slice, and answers all queries. A query's short lists are worked through
term at a time: they add up to one list of sums. That list then takes part like a single term's, with its largest sum as
bound, while documents are judged one after another: whatever can't reach the best found so far is skipped, and long
lists are only looked up for the documents that remain.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from stormpanel.llm.frames import read_table, written

# Queries are answered in blocks of about this many characters, so that what tasks are sent is bounded.
QUERY_CHARS = 4_000_000
# Documents are indexed in slices of about this many characters.
SLICE_CHARS = 4_000_000
# A list is short if it names no more than this share of a slice's documents.
SHORT_SHARE = 0.05
# Documents judged together, before the least score to beat is raised.
STRIDE = 256
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The text's terms: runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_TERM_BYTES).split()


class Statistics(NamedTuple):
    """What ranking needs to know of the whole corpus: documents with terms, their terms, and documents with each term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        """The rarer a term, the more it weighs."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))


def corpus_statistics(documents: DataFrame, asked: set[bytes]) -> Statistics:
    """Statistics of all `documents` for the terms asked for; one row for each of these reaches the driver."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding: Counter[bytes] = Counter()
        documents = terms = 0
        for frame in frames:
            for text in frame["text"]:
                found = text_terms(text)
                documents, terms = documents + bool(found), terms + len(found)
                holding.update(asked.intersection(found))
        yield pd.DataFrame({"term": [None, b"", *holding], "n": [documents, terms, *holding.values()]})

    totals = documents.select("text").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"] if r["term"] is None else bytes(r["term"]): r["n"] for r in totals.collect()}
    return Statistics(found.pop(None, 0), found.pop(b"", 0), found)


class Lists:
    """Inverted lists of a slice of documents: for each term, places of documents and what the term adds to their scores."""

    def __init__(self, counts: list[Counter], lengths: list[int], weights: list[int], corpus: Statistics):
        place = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        term = np.fromiter((t for c in counts for t in c), np.int64, len(place))
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, len(place))
        length = 75 + 25 * np.array(lengths, np.int64) * corpus.documents // max(1, corpus.terms)
        order = np.argsort(term, kind="stable")
        self._documents, self.size = place[order], len(counts)
        self._adds = (np.array(weights, np.int64)[term] * (10**9 * times // (1000 * times + 12 * length[place])))[order]
        self._starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold the term, in order, and what it adds to each."""
        at = slice(self._starts[term], self._starts[term + 1])
        return self._documents[at], self._adds[at]

    def best(self, query: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that may be among the k best: those with a score of `least` or more.

        `query` gives terms with how often each is asked for.
        """
        sums, long = np.zeros(self.size, np.int64), []
        for term, times in query:
            documents, adds = self.of(term)
            if len(documents) > SHORT_SHARE * self.size:
                long.append((times * int(adds.max()), documents, times * adds))
            elif len(documents):
                sums[documents] += times * adds
        summed = np.flatnonzero(sums)
        if len(summed) > k:
            least = max(least, int(np.partition(sums[summed], -k)[-k]))
        long.sort(key=lambda x: -x[0])
        bounds = [sum(x[0] for x in long[i:]) for i in range(len(long) + 1)]  # of all lists from the i-th on
        # Documents that stand only in lists whose bounds together stay below `least` need no look.
        leading = next(i for i, bound in enumerate(bounds) if bound < max(least, 1))
        candidates = np.zeros(self.size, bool)
        candidates[summed] = True
        for _, documents, _ in long[:leading]:
            candidates[documents] = True
        waiting, found, scores = np.flatnonzero(candidates), [summed[:0]], [sums[:0]]
        for i in range(0, len(waiting), STRIDE):
            places = waiting[i:i + STRIDE]
            score = sums[places]
            for (_, documents, adds), bound in zip(long, bounds, strict=False):
                alive = score + bound >= least
                places, score = places[alive], score[alive]
                at = np.minimum(np.searchsorted(documents, places), len(documents) - 1)
                score = score + np.where(documents[at] == places, adds[at], 0)
            use = score >= max(least, 1)
            found.append(places[use])
            scores.append(score[use])
            if sum(map(len, scores)) > k:
                scores, found = [np.concatenate(scores)], [np.concatenate(found)]
                least = max(least, int(np.partition(scores[0], -k)[-k]))
                use = scores[0] >= least
                scores, found = [scores[0][use]], [found[0][use]]
        return np.concatenate(found), np.concatenate(scores)


def _answers(documents: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """The k best documents of each task for a block of queries: query (its number), doc_id, score."""
    asked = [Counter(text_terms(q["text"])) for q in queries]
    terms = sorted(set().union(*asked))
    corpus = corpus_statistics(documents, set(terms))
    number = {t: i for i, t in enumerate(terms)}
    weights = [corpus.weight(t) for t in terms]
    numbered = [[(number[t], times) for t, times in a.items()] for a in asked]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(numbered)
        counts: list[Counter] = []
        lengths: list[int] = []
        ids: list[int] = []

        def answer() -> None:
            lists, names = Lists(counts, lengths, weights, corpus), np.array(ids, np.int64)
            for q, query in enumerate(numbered):
                known, high = best[q]
                places, scores = lists.best(query, k, int(high[-1]) if len(high) == k else 0)
                known, high = np.append(known, names[places]), np.append(high, scores)
                order = np.lexsort((known, -high))[:k]
                best[q] = known[order], high[order]

        chars = 0
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                found = text_terms(text)
                held = Counter(map(number.get, found))
                held.pop(None, None)
                counts.append(held)
                lengths.append(len(found))
                ids.append(doc_id)
                chars += len(text or "")
                if chars >= SLICE_CHARS:
                    answer()
                    counts, lengths, ids, chars = [], [], [], 0
        if ids:
            answer()
        for q, (known, high) in enumerate(best):
            if len(known):
                yield pd.DataFrame({"query": queries[q]["query"], "doc_id": known, "score": high})

    return documents.mapInPandas(search, "query long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of `documents` (doc_id, text) for each row of `queries` (item_id, text).

    Returns item_id, rank from 1, doc_id and score, best first and equal scores by doc_id, nulls first. Documents that
    share no term with a query aren't among its results, so null and empty texts have none and are in none. Repeated rows
    count and rank as rows of their own.
    """
    # Arrow has no whole numbers with nulls in pandas: an id below all others stands for null.
    no_id = -2**63
    texts = documents.select(F.coalesce("doc_id", F.lit(no_id)).alias("doc_id"), "text")
    numbered = written(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "queries")
    chars = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // QUERY_CHARS
    block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    found = [_answers(texts, numbered.where(block == i).select("query", "text").collect(), k) for i in range(blocks)]
    answers = found[0]
    for more in found[1:]:
        answers = answers.union(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(numbered.select("query", "item_id"), "query") \
        .select("item_id", "rank", F.nullif("doc_id", F.lit(no_id)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty landed documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
