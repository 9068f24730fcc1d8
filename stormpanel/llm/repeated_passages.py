"""Passages that stand in the corpus more than once, found by recompression.

Recompression shortens a text in steps: every run of one symbol gets a name, then every pair of neighbours from a left
and a right half of the alphabet, drawn anew for each step. Names follow from what they stand for, in all texts alike.
Whatever words repeat, their inner symbols repeat too; only those at the edges may differ. Three Spark rounds use this:

1. Symbols of a few words are counted over the corpus. One that occurs once rules out every window around it.
2. What is left is shortened further, down to one symbol for a text, and symbols of a window's length or more are
   counted. Those that occur again verify a long repeat, such as a copied text, at once.
3. Windows at the edges of such repeats are still open. They are counted by their own fingerprints, together with the
   windows inside each long symbol, which one text lists for all that share it.

A name goes back to one text only, never to all that share it, and counts combine before the shuffle: a passage in a
third of all texts costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import read_table, text_slices, written
from stormpanel.llm.shingles import hashed_words, mixed, powers

WINDOW = 35
# The first round counts symbols of at least so many words that the first so many steps make. Nearly every window holds
# some of them together with all that decides on them.
FIRST_STEPS = 6
FIRST_WORDS = 5
# Texts are worked on together, in slices of about this many characters.
SLICE_CHARS = 400_000
# Names of words and symbols have 63 bits; from here on they are the marks between texts, each one different.
MARK = np.uint64(2**63)
_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


class Symbols(NamedTuple):
    """A text's symbols: name, first word and end, and the stretch of words that decides that they stand there."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray


def marked_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words with a mark before, between and after the texts, and where each text starts, with the end."""
    words, first = hashed_words([t.encode() for t in texts])
    return np.insert(words, first, MARK + np.arange(len(first), dtype=np.uint64)), first + np.arange(1, len(first) + 1)


def single_words(words: np.ndarray) -> Symbols:
    """The symbols before any step."""
    at = np.arange(len(words))
    return Symbols(words, at, at + 1, at, at + 1)


def _named_runs(s: Symbols, words: np.ndarray) -> Symbols:
    first = np.flatnonzero(np.append(True, s.name[1:] != s.name[:-1]))
    last = np.append(first[1:], len(s.name)) - 1
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(s.name) - 1)
    # A run ends where another symbol stands. Mostly the next word alone tells that it is another one.
    other_before = words[s.end[before] - 1] != words[s.end[first] - 1]
    other_after = words[s.start[after]] != words[s.start[last]]
    length = (last - first + 1).astype(np.uint64)
    return Symbols(np.where(length > 1, mixed(s.name[first] + length * np.uint64(_BASES[0])), s.name[first]),
                   s.start[first], s.end[last],
                   np.minimum(s.left[first], np.where(other_before, s.end[before] - 1, s.left[before])),
                   np.maximum(s.right[last], np.where(other_after, s.start[after] + 1, s.right[after])))


def shortened(s: Symbols, words: np.ndarray, step: int) -> Symbols:
    """One step: name the runs, then the pairs of a left and a right symbol."""
    s = _named_runs(s, words)
    plain = s.name < MARK
    right_half = mixed(s.name ^ mixed(np.array([step], np.uint64))) & np.uint64(1) == 1
    first = np.append(~right_half[:-1] & right_half[1:] & plain[:-1] & plain[1:], False)
    second = np.append(False, first[:-1])
    i = np.flatnonzero(first)
    name, end = s.name.copy(), s.end.copy()
    name[i] = mixed(s.name[i] * np.uint64(_BASES[0]) + mixed(s.name[i + 1]))
    end[i] = s.end[i + 1]
    # A symbol that finds no partner depends on the neighbour that it could have had.
    left = np.where(right_half & ~second, np.append(s.left[:1], s.left[:-1]), s.left)
    right = np.where(~right_half & ~first, np.append(s.right[1:], s.right[-1:]), s.right)
    left[i], right[i] = s.left[i], s.right[i + 1]
    return Symbols(*(x[~second] for x in (name, s.start, end, left, right)))


def _made(s: Symbols, before: Symbols, least: int) -> np.ndarray:
    """Which symbols the last step made, of at least so many words."""
    return (np.searchsorted(before.start, s.end) - np.searchsorted(before.start, s.start) > 1) & (s.end - s.start >= least)


def deciding_symbols(words: np.ndarray) -> Symbols:
    """Symbols of the first round: those that lie, with all that decides on them, within some window of their text."""
    s, found, marks = single_words(words), [], np.append(0, np.cumsum(words >= MARK))
    for step in range(FIRST_STEPS):
        before, s = s, shortened(s, words, step)
        use = _made(s, before, FIRST_WORDS) & (s.right - s.left <= WINDOW) & (marks[s.left] == marks[s.right])
        found.append([x[use] for x in s])
    return Symbols(*map(np.concatenate, zip(*found, strict=True)))


def long_symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all symbols of WINDOW words or more, down to one symbol for each text."""
    s, step, found = single_words(words), 0, []
    while ((s.name[1:] < MARK) & (s.name[:-1] < MARK)).any():
        before, s, step = s, shortened(s, words, step), step + 1
        found.append(np.stack([s.start, s.end])[:, _made(s, before, WINDOW)])
    start, end = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return start, end


class Fingerprints:
    """Two independent 63-bit hashes of any stretch of words."""

    def __init__(self, words: np.ndarray):
        lanes = (words, mixed(words + np.uint64(_BASES[1])))
        self._sums = [np.append(np.uint64(0), np.cumsum(w * powers(b, len(w)))) for w, b in zip(lanes, _BASES, strict=True)]
        self._back = [powers(pow(b, -1, 2**64), len(words) + 1) for b in _BASES]

    def of(self, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """The two hashes of words start to end, for arrays of both."""
        size = (end - start).astype(np.uint64)
        return [mixed((s[end] - s[start]) * b[start] + size).view(np.int64)
                for s, b in zip(self._sums, self._back, strict=True)]


def covered(start: np.ndarray, end: np.ndarray, count: int) -> np.ndarray:
    """Which of `count` places lie in one of the stretches."""
    return np.cumsum(np.bincount(start, minlength=count + 1) - np.bincount(end, minlength=count + 1))[:count] > 0


def _places_in(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names of the symbols that the first round counts."""
    for frame in frames:
        keys, done = frame["key"].to_numpy(), 0
        for texts in text_slices(frame["text"], SLICE_CHARS):
            words, first = marked_words(texts)
            s = deciding_symbols(words)
            yield pd.DataFrame({"a": s.name.view(np.int64), "key": keys[done + np.searchsorted(first, s.start, "right") - 1]})
            done += len(texts)


ROW = "doc_id string, key long, n_words long, n_removed long, settled boolean, text string"
# Windows that may repeat, as stretches of starts, and long symbols.
AFTER_FIRST = ROW + ", open_from array<int>, open_to array<int>, a array<long>, b array<long>, start array<int>, end array<int>"
# Stretches of removed words, and of starts of windows to be counted.
AFTER_SECOND = ROW + ", removed_from array<int>, removed_to array<int>, open_from array<int>, open_to array<int>"


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def _kept(text: str, removed: np.ndarray | None = None) -> str:
    """The words that aren't removed, joined by one space."""
    words = text.encode().split()  # bytes.split cuts at ASCII white space only
    return b" ".join(words if removed is None else compress(words, ~removed)).decode()


def _joined(names: pd.Series) -> np.ndarray:
    """The names of several texts. One that occurs once can't be taken for another text's."""
    return np.concatenate([np.zeros(0, np.int64), *(x for x in names if x is not None)])


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _after_first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with the windows that no lone symbol rules out, and the long symbols made of such windows only."""
    for frame in frames:
        done = 0
        for texts in text_slices(frame["text"], SLICE_CHARS):
            part = frame.iloc[done:done + len(texts)]
            done += len(texts)
            words, first = marked_words(texts)
            s = deciding_symbols(words)
            i = np.flatnonzero(np.isin(s.name.view(np.int64), _joined(part["lone"])))
            marks, may = np.append(0, np.cumsum(words >= MARK)), np.zeros(len(words), bool)
            may[:max(0, len(words) - WINDOW + 1)] = marks[WINDOW:] == marks[:-WINDOW]
            may &= ~covered(np.maximum(s.right[i] - WINDOW, 0), s.left[i] + 1, len(words))
            # Only texts that may hold repeats are shortened further.
            any_may = np.diff(np.append(0, np.cumsum(may))[first]) > 0
            opened = np.flatnonzero((words >= MARK) | np.append(False, np.repeat(any_may, np.diff(first))))
            start, end = long_symbols(words[opened])
            start, end = opened[start], opened[end - 1] + 1
            ruled_out = np.append(0, np.cumsum(~may))
            use = ruled_out[end - WINDOW + 1] == ruled_out[start]
            order = np.argsort(start[use], kind="stable")
            start, end = start[use][order], end[use][order]
            a, b = Fingerprints(words).of(start, end)
            open_from, open_to = _stretches(may)
            symbols, windows = np.searchsorted(start, first), np.searchsorted(open_from, first)
            rows = []
            for n, (doc_id, key) in enumerate(part[["doc_id", "key"]].itertuples(index=False, name=None)):
                at, i, j, x, y = first[n], symbols[n], symbols[n + 1], windows[n], windows[n + 1]
                rows.append((doc_id, key, first[n + 1] - at - 1, 0, x == y, texts[n] if x < y else _kept(texts[n]),
                             open_from[x:y] - at, open_to[x:y] - at, a[i:j], b[i:j], start[i:j] - at, end[i:j] - at))
            yield _frame(rows, AFTER_FIRST)


def _after_second(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts whose shared long symbols are removed, with the windows to count.

    A window inside a shared long symbol is known to repeat. It is counted for the sake of other texts' windows, and only
    by the symbol's first holder.
    """
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            shared = ~np.isin(row.a, row.lone if row.lone is not None else [])
            removed = covered(row.start[shared], row.end[shared], row.n_words)
            left_out = shared & ~np.isin(row.a, row.own if row.own is not None else [])
            known = covered(row.start[left_out], row.end[left_out] - WINDOW + 1, row.n_words)
            count = covered(row.open_from, row.open_to, row.n_words) & ~known
            text = row.text if count.any() else _kept(row.text, removed)
            rows.append((row.doc_id, row.key, row.n_words, removed.sum(), not count.any(), text, *_stretches(removed), *_stretches(count)))
        yield _frame(rows, AFTER_SECOND)


def _windows(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Slices of rows, where their texts start among all words of the slice, and starts and fingerprints of windows to count."""
    for frame in frames:
        done = 0
        for texts in text_slices(frame["text"], SLICE_CHARS):
            part = frame.iloc[done:done + len(texts)]
            done += len(texts)
            words, first = marked_words(texts)
            edges = [np.concatenate([x + at for x, at in zip(part[c], first[:-1], strict=True)]) for c in ("open_from", "open_to")]
            start = np.flatnonzero(covered(*edges, len(words)))
            yield part, first, start, Fingerprints(words).of(start, start + WINDOW)


def _windows_in(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names of the windows that the third round counts."""
    for part, first, start, (a, b) in _windows(frames):
        yield pd.DataFrame({"a": a, "b": b, "key": part["key"].to_numpy()[np.searchsorted(first, start, "right") - 1]})


def _after_third(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without what was removed before and without the words of windows that aren't lone."""
    for part, first, start, (a, _) in _windows(frames):
        start = start[~np.isin(a, _joined(part["lone"]))]
        texts, rows = np.searchsorted(start, first), []
        for n, row in enumerate(part.itertuples(index=False)):
            again = start[texts[n]:texts[n + 1]] - first[n]
            removed = covered(np.append(row.removed_from, again), np.append(row.removed_to, again + WINDOW), row.n_words)
            rows.append((row.doc_id, row.key, row.n_words, removed.sum(), True, _kept(row.text, removed)))
        yield _frame(rows, ROW)


def _lone(names: DataFrame, *name: str) -> DataFrame:
    """For each key, its names that occur once in the whole corpus."""
    return names.groupBy(*name).agg(F.min("key").alias("key"), F.count("*").alias("n")).where("n = 1") \
        .groupBy("key").agg(F.collect_list("a").alias("lone"))


def remove_repeated_passages(documents: DataFrame, result: Column) -> DataFrame:
    """Remove every word that lies in WINDOW consecutive words which also start anywhere else in the corpus.

    Returns doc_id, n_words, n_removed and `result`, an expression over `text`, the kept words joined by one space (pass
    F.col("text") for the text itself; a digest spares writing it). All copies of a passage go. Null texts are empty.
    Repeated rows repeat each other, so texts of WINDOW words or more lose all words. Texts of any length are worked on
    whole, and an empty table gives no rows.
    """
    # Names are looked up within the text that a key leads to, so two texts with one key do no harm.
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select(F.col("doc_id").cast("string"), "text", F.xxhash64("doc_id", "text").alias("key"))

    def settled(state: DataFrame) -> DataFrame:
        """A round's state, written: settled texts need their result only, the others their text only."""
        return written(state.withColumn("result", F.when(F.col("settled"), result))
                       .withColumn("text", F.when(~F.col("settled"), F.col("text"))), "passages")

    lone = _lone(rows.mapInPandas(_places_in, "a long, key long"), "a")
    first = settled(rows.join(lone, "key", "left").mapInPandas(_after_first, AFTER_FIRST))
    state = first.where("NOT settled").drop("result")
    holders = state.select("key", F.explode(F.arrays_zip("a", "b")).alias("name")).groupBy("name.a", "name.b") \
        .agg(F.min("key").alias("key"), F.count("*").alias("n")).groupBy("key") \
        .agg(F.collect_list(F.when(F.col("n") == 1, F.col("a"))).alias("lone"), F.collect_list(F.when(F.col("n") > 1, F.col("a"))).alias("own"))
    second = settled(state.join(holders, "key", "left").mapInPandas(_after_second, AFTER_SECOND))
    state = second.where("NOT settled").drop("result")
    lone = _lone(state.mapInPandas(_windows_in, "a long, b long, key long"), "a", "b")
    third = state.join(lone, "key", "left").mapInPandas(_after_third, ROW).withColumn("result", result)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), "n_words", "n_removed", "result"]
    return first.where("settled").select(*columns).union(second.where("settled").select(*columns)).union(third.select(*columns))


def distinct_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of what is left of every landed document once repeated passages are gone."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), F.sha2("text", 256)) \
        .withColumnRenamed("result", "kept_sha256")
