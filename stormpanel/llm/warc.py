"""WARC records as a chunked table.

A record's bytes are rows of (record, chunk, data): joined in chunk order they
are the record as a WARC file holds it. Payloads are written and read a chunk
at a time, and every row carries the payload's SHA-1 up to its end, so neither
side needs a second copy of a large payload and damage shows at once. Equal
payloads are stored once; the other pages' records are revisits of it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import read_table, task_number
from stormpanel.storage import run_dir

CHUNK_CHARS = 1 << 20
# Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 1000
CHUNKS = "record long, chunk int, last boolean, data binary, digest string"
RECORDS = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add payload (null html as empty), payload_bytes, payload_digest and refers_to, null for responses.

    Of equal payloads the largest page_id is the response; rows that repeat that page_id are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("payload_bytes"),
                       F.sha1(payload).alias("payload_digest"))
    first = own.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest") \
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    return own.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id").eqNullSafe(F.col("response")), None).otherwise(F.col("response"))) \
        .drop("response")


def _head(page_id: str | None, url: str | None, size: int, digest: str, refers_to: str | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {re.sub(r'\s+', ' ', url or '')}",
             f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(http) + (0 if revisit else size)}"]
    return "\r\n".join([*lines, "", http]).encode()


def write_records(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of `pages` (page_id, url, html) to a chunk table at `path`.

    `date` is the capture time to state. Null page_ids and urls are kept as such.
    """
    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record = task_number() << 40
        for frame in frames:
            rows, held = [], 0
            for row in frame.itertuples(index=False):
                refers_to = row.refers_to if isinstance(row.refers_to, str) else None
                page_id = row.page_id if isinstance(row.page_id, str) else None
                data = _head(page_id, row.url, row.payload_bytes, row.payload_digest, refers_to, date)
                digest, text = hashlib.sha1(), "" if refers_to is not None else row.payload
                for chunk, at in enumerate(range(0, max(1, len(text)), CHUNK_CHARS)):
                    part = text[at:at + CHUNK_CHARS].encode()
                    digest.update(part)
                    last = at + CHUNK_CHARS >= len(text)
                    rows.append((record, chunk, last, data + part + b"\r\n\r\n" * last, digest.hexdigest()))
                    data, held = b"", held + len(part)
                    if held > 4 * CHUNK_CHARS:
                        yield pd.DataFrame(rows, columns=["record", "chunk", "last", "data", "digest"])
                        rows, held = [], 0
                record += 1
            yield pd.DataFrame(rows, columns=["record", "chunk", "last", "data", "digest"])

    with_revisits(pages).select(F.col("page_id").cast("string"), "url", "payload", "payload_bytes", "payload_digest",
                                F.col("refers_to").cast("string")).mapInPandas(chunks, CHUNKS).write.parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records at `path`: page_id, payload size and digest, record_type and refers_to.

    Sizes and digests of responses are those of the payload bytes read; a chunk that doesn't match its digest stops
    the job. Only records of several chunks are shuffled.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head: dict[str, str] = {}
        digest, size, left = hashlib.sha1(), 0, 0
        for frame in frames:
            rows = []
            for record, chunk, last, data, stated in frame.itertuples(index=False, name=None):
                start = 0
                if chunk == 0:
                    end = data.index(b"\r\n\r\n") + 4
                    start = data.index(b"\r\n\r\n", end) + 4
                    head = dict(x.split(": ", 1) for x in data[:end - 4].decode().split("\r\n")[1:])
                    digest, size = hashlib.sha1(), 0
                    left = int(head["Content-Length"]) - (start - end)
                    full = int(re.search(rb"Content-Length: (\d+)", data[end:start])[1])
                part = memoryview(data)[start:start + left]
                digest.update(part)
                size, left = size + len(part), left - len(part)
                if digest.hexdigest() != stated:
                    raise ValueError(f"record {record}, chunk {chunk}: the payload does not match its digest")
                if last:
                    revisit = head["WARC-Type"] == "revisit"
                    rows.append((_page(head["WARC-Record-ID"]), full if revisit else size,
                                 head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest.hexdigest(),
                                 head["WARC-Type"], _page(head["WARC-Refers-To"]) if revisit else None))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])

    chunks = spark.read.schema(CHUNKS).parquet(path)
    whole = (F.col("chunk") == 0) & F.col("last")
    parts = chunks.where(~whole).repartition("record").sortWithinPartitions("record", "chunk")
    return chunks.where(whole).mapInPandas(parse, RECORDS).union(parts.mapInPandas(parse, RECORDS)) \
        .withColumns({"page_id": F.col("page_id").cast("long"), "refers_to": F.col("refers_to").cast("long")})


def _page(urn: str) -> str | None:
    name = urn.removeprefix("<urn:page:").removesuffix(">")
    return None if name == "None" else name


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records and read the archive back."""
    path = f"{run_dir(spark, 'warc')}/records"
    write_records(read_table(spark, data_dir, "pages"), path)
    return read_records(spark, path)
