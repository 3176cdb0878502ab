"""Reading web archives: segments put together, transfer framing decoded.

A long record may be cut into segments: the first keeps the record's type, the others
are of type ``continuation`` and name the first as their origin. Only segments are
shuffled, grouped by origin; all other records are finished where they are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.settle import settle

_RECORD = "record_id string, record_type string, uri string, refers_to string"
_PARTS = f"{_RECORD}, origin string, segment int, total long, block binary"
_PAYLOADS = f"{_RECORD}, payload binary, payload_bytes long, payload_digest string"


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file,
    compressed or not."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))) if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} ends early")
        yield headers, block


def payload(block: bytes) -> bytes:
    """The body of an HTTP response, without chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        if len(out[-1]) != size:
            raise ValueError("a chunk ends early")
        at = end + 4 + size


def read_warc(spark: SparkSession, path: str, *, keep_payload: bool = True) -> DataFrame:
    """The response and revisit records of the archives under ``path``.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to`` (the record that a revisit
    repeats), ``payload`` (null for revisits or without ``keep_payload``), ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1). The last two are the full payload's, for revisits
    those of the record they refer to. Segments are ordered by number. One missing, or a
    total length that doesn't match, fails the job, as do broken records. Other record
    types are skipped. Each archive file must fit in a task's memory."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for h, block in records(archive):
                    if h.get("warc-type") in ("response", "revisit", "continuation"):
                        own, number = h["warc-record-id"], int(h.get("warc-segment-number", 0))
                        total = h.get("warc-segment-total-length")
                        rows.append((own, h["warc-type"], h.get("warc-target-uri"), h.get("warc-refers-to"),
                                     h.get("warc-segment-origin-id", own), number, int(total) if total else None, block))
                    if len(rows) >= 500:
                        yield pd.DataFrame(rows, columns=names(_PARTS)).astype({"total": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names(_PARTS)).astype({"total": "Int64"})

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for *record, block in batch[[*names(_RECORD), "block"]].itertuples(index=False):
                if record[1] == "revisit":
                    rows.append((*record, None, None, None))
                else:
                    body = payload(block)
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    rows.append((*record, body if keep_payload else None, len(body), digest))
            yield pd.DataFrame(rows, columns=names(_PAYLOADS)).astype({"payload_bytes": "Int64"})

    def names(schema: str) -> list[str]:
        return [c.split()[0] for c in schema.split(", ")]

    parts = spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _PARTS)
    first = F.min_by(F.struct(*names(_RECORD)), "segment")
    joined = (
        parts.where("segment > 0")
        .groupBy("origin")
        .agg(first.alias("r"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("s"), F.max("total").alias("total"))
        .withColumn("block", F.aggregate("s", F.lit(b""), lambda all_, x: F.concat(all_, x["block"])))
    )
    complete = (F.element_at("s", -1)["segment"] == F.size("s")) & F.col("total").eqNullSafe(F.length("block"))
    joined = joined.select(
        "r.*", F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("incomplete record "), "origin")).cast("binary")).alias("block")
    )
    whole = parts.where("segment = 0").select(*names(_RECORD), "block").unionByName(joined)
    found = settle(whole.mapInPandas(finish, _PAYLOADS), "records")
    known = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d")
    )
    return found.join(known, "refers_to", "left").select(
        *names(_RECORD), "payload", F.coalesce("payload_bytes", "n").alias("payload_bytes"), F.coalesce("payload_digest", "d").alias("payload_digest")
    )
