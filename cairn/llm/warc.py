"""Write and read WARC archives compressed with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds the dictionary, followed by
one frame for each record.  Spark's text writer puts the frames into files, so
archives land on any file system and appear only when a task commits.  The
"line separator" between rows is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY, SKIPPABLE = 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary, error string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: an HTTP response with its payload, or a revisit without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri:
        lines.append("WARC-Target-URI: " + "".join(c for c in uri if c.isprintable()))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of one record; raises ValueError where its headers, lengths or digests don't hold."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"bad header line: {line[:80]}")
        fields[name.strip().lower()] = value.strip()
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    if missing or not fields["content-length"].isdigit():
        raise ValueError(f"missing or bad headers: {', '.join(missing) or 'content-length'}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("the block's length differs from Content-Length")
    block = rest[:size]
    own = fields.get("warc-block-digest")
    if own and own != f"sha1:{digest(block)}":
        raise ValueError("the block's digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, payload_digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    lengths = [x[15:].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    if kind == "response" and (payload_digest != digest(payload) or lengths != [str(len(payload)).encode()]):
        raise ValueError("the payload's digest or length differs")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(lengths[0]) if lengths else None,
        "payload_digest": payload_digest,
        "payload": payload if kind == "response" else None,
        "error": None,
    }


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, by its block headers."""
    head = bytes(data[at : at + 18])
    end = at + zstd.frame_header_size(head)
    last = False
    while not last:
        if end + 3 > len(data):
            raise ValueError("a frame is cut short")
        block = int.from_bytes(data[end : end + 3], "little")
        last = bool(block & 1)
        end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    return end + 4 * zstd.get_frame_parameters(head).has_checksum


def records(content: bytes) -> Iterator[dict]:
    """All records of an archive; a damaged one gives a row with ``error`` only."""
    data, at, machine = memoryview(content), 0, zstd.ZstdDecompressor()
    while at < len(data):
        try:
            magic, size = struct.unpack("<II", data[at : at + 8])
            if magic in SKIPPABLE:
                if magic == DICTIONARY and at == 0:
                    machine = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(bytes(data[8 : 8 + size])))
                at += 8 + size
                continue
            end = frame_end(data, at)
        except (ValueError, struct.error, zstd.ZstdError) as problem:
            yield {"error": f"at byte {at}: {problem}"}  # what follows can't be told apart any more
            return
        try:
            yield parse(machine.decompress(data[at:end], max_output_size=0))
        except (ValueError, zstd.ZstdError) as problem:
            yield {"error": f"at byte {at}: {problem}"}
        at = end


def train(pages: DataFrame, samples: int = 200, sample_bytes: int = 1 << 15, size: int = 1 << 16) -> bytes:
    """A dictionary from up to ``samples`` payloads' first ``sample_bytes``; empty if there are too few."""
    taken = [bytes(r[0]) for r in pages.select(F.substring("payload", 1, sample_bytes)).where("length(payload) > 0").limit(samples).collect()]
    try:
        return zstd.train_dictionary(size, taken).as_bytes()
    except zstd.ZstdError:
        return b""


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of equal payloads of ``least_bytes`` or more, all but the largest id refer to that one."""
    pages = pages.withColumn("sha1", F.when(F.length("payload") >= least_bytes, F.sha1("payload")))
    last = pages.where("sha1 is not null").groupBy("sha1").agg(F.max("page_id").alias("last"))
    refers_to = F.when(F.col("page_id") != F.col("last"), F.col("last"))
    return pages.join(last, "sha1", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, path: str, dictionary: bytes, prefix: str = "urn:page:", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (page_id, url, payload, refers_to), one archive for each partition."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstd.ZstdCompressionDict(dictionary) if dictionary else None
        machine, first = zstd.ZstdCompressor(level=3, dict_data=shared, write_checksum=True), bool(dictionary)
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if first:
                    out.append(struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary)
                    first = False
                target = None if row["refers_to"] is None else f"{prefix}{row['refers_to']}"
                out.append(machine.compress(record(f"{prefix}{row['page_id']}", row["url"], row["payload"], target, date)))
            yield pa.record_batch([pa.array(out, pa.binary())], ["value"])

    pages.mapInArrow(frames, "value binary").select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of all archives under ``path``; ``error`` says what is wrong with a damaged one.

    Without ``payloads`` they are still checked, but left NULL.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        for batch in batches:
            for content in batch.column(0):
                found = []
                for row in records(content.as_py()):
                    found.append(row if payloads else row | {"payload": None})
                    if len(found) == 200:
                        yield pa.record_batch([pa.array([r.get(n) for r in found], kinds.get(n, pa.string())) for n in names], names)
                        found = []
                if found:
                    yield pa.record_batch([pa.array([r.get(n) for r in found], kinds.get(n, pa.string())) for n in names], names)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(rows, FIELDS)
