"""Packing documents into full training windows at target source proportions.

Every source is a queue of tokens. Deficit round-robin serves each window:
each queue is entitled to its share of the window, whole tokens are taken,
and the fraction it is owed carries over to the next window. What a queue has
been served before window w is thus a rounded multiple of w, so any task can
place any document from the queue lengths alone, and deficits carry across
partitions as they do across windows.

With the corpus's own token shares as targets all queues end together: every
window but the last is full, and no token is dropped or repeated.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import in_global_order, read_table, task_number, text_slices, written
from stormpanel.llm.tokens import ID_TYPE, file_encoder, tokenizer_path

WINDOW = 2048
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
TOKENS = "part int, source string, doc_id string, before long, n long, ids binary"
PIECES = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "source string")


class Rounds:
    """How many tokens each queue has been served before each window.

    `queues` are token counts in serving order, each at least total / window, so that a queue's share of a window
    is a token or more. Shares are rounded over running sums of queues: windows come out exactly full, and a queue
    is never more than a token off what it is entitled to.
    """

    def __init__(self, queues: list[int], window: int):
        self.ends = np.cumsum([0, *queues], dtype=object).tolist()
        self.total, self.window = self.ends[-1], window

    def _served_up_to(self, queue: int, windows: int) -> int:
        return self.ends[queue] * min(windows * self.window, self.total) // self.total

    def served(self, queue: int, windows: int) -> int:
        """Tokens of `queue` in the first `windows` windows."""
        return self._served_up_to(queue + 1, windows) - self._served_up_to(queue, windows)

    def pieces(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut the tokens [start, end) of a queue: (window, offset in it, first token, end)."""
        length = self.ends[queue + 1] - self.ends[queue]
        window = max(0, start * self.total // (length * self.window) - 2)
        while self.served(queue, window + 1) <= start:
            window += 1
        while start < end:
            first, last = self.served(queue, window), min(end, self.served(queue, window + 1))
            if last > start:
                ahead = self._served_up_to(queue, window + 1) - self._served_up_to(queue, window)
                yield window, ahead + start - first, start, last
                start = last
            window += 1


def queues_of(totals: list[tuple[str | None, int]], window: int) -> tuple[list[int], dict[str | None, tuple[int, int]]]:
    """Queue lengths, and for each source its queue and the tokens that stand before it there.

    A source due less than one token a window shares a queue with others of its kind, so there are never more
    queues than tokens in a window.
    """
    total = sum(n for _, n in totals)
    lengths: list[int] = []
    place: dict[str | None, tuple[int, int]] = {}
    for source, n in sorted(totals, key=lambda x: (x[1], x[0] is not None, x[0] or "")):
        if not lengths or lengths[-1] * window >= total:
            lengths.append(0)
        place[source] = len(lengths) - 1, lengths[-1]
        lengths[-1] += n
    if len(lengths) > 1 and lengths[-1] * window < total:  # the last few small sources join the queue before them
        last, kept = len(lengths) - 1, lengths[-2]
        place = {s: (q - 1, kept + ahead) if q == last else (q, ahead) for s, (q, ahead) in place.items()}
        lengths[-2:] = [kept + lengths[-1]]
    return lengths, place


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Pack every document of `documents` (doc_id, text, source) into windows of `window` tokens.

    Returns a row for each piece of a document: where it starts in the document, its length and checksum, its
    window and its offset there. Null texts are empty (the end id alone), a null source is a source, repeated rows
    are documents of their own, and an empty table gives no rows. Token totals of partitions and sources reach the
    driver, never rows.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = file_encoder(tokenizer_file), task_number()
        source, before = None, 0
        for frame in frames:
            done = 0
            for texts in text_slices(frame["text"]):
                rows = frame.iloc[done:done + len(texts)]
                ids, places, done = [x + end for x in encoder.encode(texts)], [], done + len(texts)
                for name, x in zip(rows["source"], ids, strict=True):
                    source, before = name, before if name == source else 0
                    places.append(before)
                    before += len(x) // 4
                yield pd.DataFrame({"part": part, "source": rows["source"], "doc_id": rows["doc_id"],
                                    "before": places, "n": [len(x) // 4 for x in ids], "ids": ids})

    ordered = in_global_order(documents.select("source", "doc_id", "text"), "source", "doc_id") \
        .select("source", F.col("doc_id").cast("string"), "text")
    tokens = written(ordered.mapInPandas(encode, TOKENS), "packed-tokens")
    totals = tokens.groupBy("part", "source").agg(F.sum("n").alias("n")).collect()
    by_source: dict[str | None, int] = {}
    starts: dict[tuple[int, str | None], int] = {}
    for t in sorted(totals, key=lambda t: t["part"]):
        starts[t["part"], t["source"]] = by_source.get(t["source"], 0)
        by_source[t["source"]] = by_source.get(t["source"], 0) + t["n"]
    lengths, place = queues_of(list(by_source.items()), window)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rounds = Rounds(lengths, window)
        for frame in frames:
            rows = []
            for part, source, doc_id, before, n, ids in frame.itertuples(index=False, name=None):
                queue, ahead = place[source]
                first = ahead + starts[part, source] + before
                for sequence, offset, a, b in rounds.pieces(queue, first, first + n):
                    check = zlib.crc32(ids[4 * (a - first):4 * (b - first)])
                    rows.append((doc_id, a - first, b - a, check, n, sequence, offset, source))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return tokens.mapInPandas(cut, PIECES).withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the landed documents at the corpus's own source proportions."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT)
