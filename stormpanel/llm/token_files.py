"""Token-id tables in patched frame-of-reference blocks.

Ids are stored in blocks of BLOCK. A block keeps its minimum and the
differences from it, packed at the width that fits most of them; the high
parts of the few larger ones stand in an exception list. The block index
gives where each block's packed bytes start, so one block can be read alone.

Files are Parquet, one row for each segment of whole documents: any store
that Spark can write is a target, and a lost executor's part is written anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import in_global_order, offsets, read_table, task_number, text_slices
from stormpanel.llm.tokens import ID_TYPE, file_encoder, tokenizer_path
from stormpanel.storage import run_dir

BLOCK = 128
# Share of a block's values that the packed width must hold.
PACKED_SHARE = 0.9
# A segment is closed at the first document end after this many ids.
SEGMENT_IDS = 1 << 17
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEGMENT = ("part int, first_id long, doc_ids array<string>, doc_lengths array<long>, minima binary, widths binary, "
           "block_index binary, packed binary, exception_counts binary, exception_places binary, exceptions binary")


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of BLOCK values of `width` bits: 32 values in each of BLOCK / 32 lanes of 32-bit words."""
    lanes = values.reshape(len(values), 32, -1)
    words = np.zeros((len(values), width, lanes.shape[2]), np.uint32)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        words[:, word] |= lanes[:, i] << np.uint32(shift)
        if shift + width > 32:
            words[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
    return words.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The rows of values that `_pack` packed."""
    words = words.reshape(len(words), width, -1)
    lanes = np.empty((len(words), 32, words.shape[2]), np.uint32)
    for i in range(32):
        word, shift = divmod(i * width, 32)
        lanes[:, i] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            lanes[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
    return lanes.reshape(len(words), -1) & np.uint32(2**width - 1)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """The encoded parts of an array of unsigned 32-bit ids; the last block is filled up with the first id."""
    blocks = -(-len(ids) // BLOCK)
    full = np.full(blocks * BLOCK, ids[0] if blocks else 0, np.uint32)
    full[:len(ids)] = ids
    full = full.reshape(blocks, BLOCK)
    minima = full.min(axis=1, initial=2**32 - 1)
    rest = full - minima[:, None]
    at = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    high = np.partition(rest, at, axis=1)[:, at] if blocks else np.zeros(0, np.uint32)
    widths = np.frexp(high.astype(float))[1].astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * BLOCK // 32)])
    packed = np.zeros(starts[-1], np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        body = _pack(rest[rows] & np.uint32(2**width - 1), width)
        packed[starts[rows][:, None] + np.arange(body.shape[1])] = body
    over = (rest.astype(np.uint64) >> widths.astype(np.uint64)[:, None]).astype("<u4")
    row, place = np.nonzero(over)
    return {"minima": minima.astype("<u4").tobytes(), "widths": widths.tobytes(),
            "block_index": starts[:-1].astype("<u8").tobytes(), "packed": packed.astype("<u4").tobytes(),
            "exception_counts": np.bincount(row, minlength=blocks).astype(np.uint8).tobytes(),
            "exception_places": place.astype(np.uint8).tobytes(), "exceptions": over[row, place].tobytes()}


def unpack_ids(parts: dict[str, bytes], count: int) -> np.ndarray:
    """The `count` ids that `pack_ids` encoded."""
    minima, widths = np.frombuffer(parts["minima"], "<u4"), np.frombuffer(parts["widths"], np.uint8)
    starts, packed = np.frombuffer(parts["block_index"], "<u8"), np.frombuffer(parts["packed"], "<u4")
    rest = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        rest[rows] = _unpack(packed[starts[rows][:, None].astype(np.int64) + np.arange(width * BLOCK // 32)], width)
    counts = np.frombuffer(parts["exception_counts"], np.uint8)
    row = np.repeat(np.arange(len(minima)), counts)
    high = np.frombuffer(parts["exceptions"], "<u4").astype(np.uint64) << widths[row].astype(np.uint64)
    rest[row, np.frombuffer(parts["exception_places"], np.uint8)] |= high.astype(np.uint32)
    return (rest + minima[:, None]).reshape(-1)[:count]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every document's text, append `end_id`, and write all ids to `path` in ascending doc_id order.

    Null texts are empty: the end id alone. Null doc_ids come first; repeated ones keep the table's order.
    """
    end = np.array([end_id], ID_TYPE).tobytes()

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = file_encoder(tokenizer_file)
        part, first = task_number(), 0
        doc_ids: list[str | None] = []
        held: list[bytes] = []
        size = 0

        def close() -> pd.DataFrame:
            return pd.DataFrame([{"part": part, "first_id": first, "doc_ids": doc_ids,
                                  "doc_lengths": [len(x) // 4 for x in held],
                                  **pack_ids(np.frombuffer(b"".join(held), ID_TYPE))}])

        for frame in frames:
            names, done = frame["doc_id"].tolist(), 0
            for texts in text_slices(frame["text"]):
                for ids in encoder.encode(texts):
                    doc_ids.append(names[done])
                    held.append(ids + end)
                    done, size = done + 1, size + len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield close()
                        first, size, doc_ids, held = first + size, 0, [], []
        if held:
            yield close()

    in_global_order(documents.select("doc_id", "text"), "doc_id") \
        .select(F.col("doc_id").cast("string"), "text").mapInPandas(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from `path`: doc_id, start (ids before it in the whole set), n_tokens and ids (binary)."""
    files = spark.read.schema(SEGMENT).parquet(path)
    totals = files.select("part", F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")) \
        .groupBy("part").agg(F.sum("n").alias("n")).collect()  # one row for each written partition
    before = offsets((t["part"], t["n"]) for t in totals)

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for segment in frame.to_dict("records"):
                lengths = np.asarray(segment["doc_lengths"], np.int64)
                ids = unpack_ids(segment, int(lengths.sum())).astype(ID_TYPE).tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame({
                    "doc_id": segment["doc_ids"], "start": before[segment["part"]] + segment["first_id"] + starts,
                    "n_tokens": lengths, "ids": [ids[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)]})

    return files.mapInPandas(documents, "doc_id string, start long, n_tokens long, ids binary") \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids and read them back: place, length and checksum of each document's ids."""
    path = f"{run_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
