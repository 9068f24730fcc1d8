"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

A piece of text starts as its bytes. The tree's leaves hold, for each live
byte position, the rank of joining it with its next live neighbour; inner
nodes hold the leftmost minimum. Each merge takes the root and updates the
leaves of the two live neighbours it touches, in logarithmic time, so a piece
of n bytes costs O(n log n) however long it is.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import read_table, text_slices
from stormpanel.llm.tokens import ID_TYPE, CachedEncoder, tokenizer_path

# The pattern whose matches are encoded separately; it belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_NO_PAIR = 1 << 31
# Pieces up to this many bytes are merged together, one merge of every piece per step.
_SHORT = 64


class ByteBPE:
    """Encoder and decoder for a table of byte strings and their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {ranks[t[:i]] << 32 | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._joined = np.array([pairs[k] for k in self._pairs.tolist()], np.int64)

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a rank file: a base64 byte string and its rank in each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as bytes of ID_TYPE."""
        raw = [p.encode() for p in pieces]
        out: list[bytes] = [b""] * len(raw)
        by_width: dict[int, list[int]] = {}
        for i, r in enumerate(raw):
            by_width.setdefault(max(2, 1 << (len(r) - 1).bit_length()) if r else 0, []).append(i)
        for width, rows in by_width.items():
            if width > _SHORT:
                for i in rows:
                    out[i] = np.array(self._merge_long(raw[i]), ID_TYPE).tobytes()
            elif width:
                for i, ids in zip(rows, self._merge_short([raw[i] for i in rows], width), strict=True):
                    out[i] = ids
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids (as bytes of ID_TYPE) stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, ID_TYPE).tolist()))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._joined[at], _NO_PAIR)

    def _merge_short(self, raw: list[bytes], width: int) -> list[bytes]:
        """Merge many pieces of at most `width` bytes, each with its own tree."""
        n = len(raw)
        sizes = np.fromiter(map(len, raw), np.int64, n)
        place = np.arange(width)
        filled = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raw), np.uint8).reshape(n, width)
        ids = np.zeros((n, width + 1), np.int64)  # the last column stands for "no neighbour"
        ids[:, :width] = self._byte_ids[filled]
        live = np.zeros((n, width + 1), bool)
        live[:, :width] = place < sizes[:, None]
        after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), sizes[:, None])
        after[after == sizes[:, None]] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        # A node holds rank * width + position, so that the smallest value is the leftmost minimum.
        none = _NO_PAIR * width
        tree = np.full((n, 2 * width), none, np.int64)
        rank = self._pair_ranks(ids[:, :width - 1], ids[:, 1:width])
        joins = live[:, 1:width] & (rank < _NO_PAIR)
        tree[:, width:2 * width - 1] = np.where(joins, rank * width + place[:-1], none)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
            node = leaf + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def leaf_value(rows: np.ndarray, leaf: np.ndarray) -> np.ndarray:
            right = after[rows, leaf]
            rank = self._pair_ranks(ids[rows, leaf], ids[rows, right])
            return np.where((right < width) & (rank < _NO_PAIR), rank * width + leaf, none)

        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows):
            top = tree[rows, 1]
            left = top % width
            right = after[rows, left]
            beyond = after[rows, right]
            ids[rows, left] = top // width
            live[rows, right] = False
            after[rows, left] = beyond
            before[rows, beyond] = left
            put(rows, right, none)
            put(rows, left, leaf_value(rows, left))
            inner = before[rows, left] >= 0
            if inner.any():
                r, previous = rows[inner], before[rows, left][inner]
                put(r, previous, leaf_value(r, previous))
            rows = rows[tree[rows, 1] < none]
        flat = ids[live].astype(ID_TYPE).tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, raw: bytes) -> list[int]:
        """Merge one long piece with a tree of its own."""
        n, tokens, ranks = len(raw), self.tokens, self.ranks
        width = 1 << (n - 1).bit_length()
        none = _NO_PAIR * width
        ids: list[int | None] = self._byte_ids[np.frombuffer(raw, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n))

        def leaf_value(i: int) -> int:
            rank = ranks.get(tokens[ids[i]] + tokens[ids[after[i]]]) if after[i] < n else None
            return none if rank is None else rank * width + i

        tree = [none] * width + [leaf_value(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(leaf: int, value: int) -> None:
            node = leaf + width
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            right = after[left]
            ids[left], ids[right] = rank, None
            after[left] = after[right]
            before[after[right]] = left
            put(right, none)
            put(left, leaf_value(left))
            if before[left] >= 0:
                put(before[left], leaf_value(before[left]))
        return [i for i in ids if i is not None]


_LOADED: dict[str, tuple[ByteBPE, CachedEncoder]] = {}


def load(path: str) -> tuple[ByteBPE, CachedEncoder]:
    """The coder of a rank file and its encoder for whole texts; one of each per Python worker."""
    if path not in _LOADED:
        coder = ByteBPE.from_file(path)
        _LOADED[path] = coder, CachedEncoder(coder.encode_pieces, regex.compile(SPLIT_PATTERN).findall)
    return _LOADED[path]


def encode_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token ids of every document's whole text: doc_id and ids (unsigned 32-bit little-endian binary).

    A null or empty text has no ids. Repeated rows and null ids stay as rows of their own; other columns go.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, encoder = load(rank_file)
        for frame in frames:
            done = 0
            for texts in text_slices(frame["text"]):
                yield pd.DataFrame({"doc_id": frame["doc_id"].iloc[done:done + len(texts)],
                                    "ids": encoder.encode(texts)})
                done += len(texts)

    return documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(encode, "doc_id string, ids binary") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, ids and `decoded`, the bytes they stand for, for a frame made by `encode_documents`."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, _ = load(rank_file)
        for frame in frames:
            for start in range(0, len(frame), 200):
                part = frame.iloc[start:start + 200]
                yield part.assign(decoded=[coder.decode(x) for x in part["ids"]])

    return encoded.select(F.col("doc_id").cast("string"), "ids") \
        .mapInPandas(decode, "doc_id string, ids binary, decoded binary") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; per document the token count and digests of the ids and of the decoded bytes."""
    path = tokenizer_path(RANK_FILE)
    coded = decode_documents(encode_documents(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
