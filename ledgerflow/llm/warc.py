"""Web archives compressed record by record with a shared dictionary.

The writer builds a Zstandard dictionary from some of the records, embeds it in
a skippable frame at the start of every file, and compresses each WARC record
as a frame of its own.  Pages with equal payloads are stored once: the page
with the smallest id is the response, the others are revisits that refer to it.

Files are written and read by Spark's text source, so any storage that Spark
reaches will do, lost tasks are repeated cleanly and one file can be read by
many tasks.  Its line separator is an empty skippable frame, which every
Zstandard decoder passes over; frames never contain it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = "P*M\x18\0\0\0\0"
_SEPARATOR = SEPARATOR.encode()
DICTIONARY_BYTES = 1 << 16
SAMPLE_RECORDS = 500
SAMPLE_CHARS = 20_000
READ_BACK = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record around an HTTP response; a revisit has only the response's head."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of READ_BACK; a response's size and digest are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base32_sha1(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like these; plain bytes of them if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def skippable_frame(dictionary: bytes) -> bytes:
    """The leading frame of a file: the dictionary, compressed if it would hold a separator."""
    if _SEPARATOR in dictionary:
        dictionary = zstandard.compress(dictionary)
    return DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary


def embedded_dictionary(frame: bytes) -> zstandard.ZstdCompressionDict:
    data = frame[8:]
    return zstandard.ZstdCompressionDict(zstandard.decompress(data) if data.startswith(zstandard.FRAME_HEADER) else data)


def compress_record(record: bytes, dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """One frame; another level if the compressed bytes happen to hold a separator.

    A record that holds separators itself may keep them at every level.  Then a
    new block begins inside each, whose header breaks it up.
    """
    for level in range(3, 20):
        frame = zstandard.ZstdCompressor(level, dict_data=dictionary).compress(record)
        if _SEPARATOR not in frame:
            return frame
    half = len(_SEPARATOR) // 2
    first, *others = record.split(_SEPARATOR)
    pieces = [first, *(_SEPARATOR[half:] + other for other in others)]
    pieces = [piece + _SEPARATOR[:half] for piece in pieces[:-1]] + pieces[-1:]
    stream = zstandard.ZstdCompressor(3, dict_data=dictionary).compressobj(size=len(record))
    blocks = [stream.compress(piece) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for piece in pieces]
    frame = b"".join(blocks) + stream.flush()
    if _SEPARATOR not in frame:
        return frame
    raise ValueError("no compression level keeps the separator out of a record")


def first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For payloads of ``min_bytes`` or more that several pages have: digest and smallest page_id."""
    copies = pages.where(F.octet_length("html") >= min_bytes).groupBy("digest")
    return copies.agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Archive every row of ``pages`` (page_id, url, html) under a new folder ``path``.

    Null html is an empty payload, a null url leaves the address out, further
    columns are ignored.  Payloads under ``min_bytes`` are always stored.
    An empty table gives an archive without records.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    sample = pages.select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(SAMPLE_RECORDS).collect()
    dictionary = train_dictionary([build_record(r["page_id"], r["url"], r["html"].encode(), None, date) for r in sample]) if sample else b""

    # Stored first, so that Spark knows its size when it picks the join.
    pages = pages.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copies = new_work_dir(spark, "equal-payloads")
    first_copies(pages, min_bytes).write.mode("overwrite").parquet(copies)
    first = spark.read.schema("digest string, first_id long").parquet(copies)
    shared = (F.octet_length("html") >= min_bytes) & (F.col("first_id") != F.col("page_id"))
    pages = pages.join(first, "digest", "left").select("page_id", "url", "html", F.when(shared, F.col("first_id")).alias("refers_to"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_dictionary, started = zstandard.ZstdCompressionDict(dictionary), False
        shared_dictionary.precompute_compress(level=3)
        for batch in batches:
            frames = [] if started or not batch.num_rows else [skippable_frame(dictionary)]
            started |= batch.num_rows > 0
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                frames.append(compress_record(build_record(page_id, url, html.encode(), refers_to, date), shared_dictionary))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = pages.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive that ``write_archive`` made, with the columns of READ_BACK."""
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.startswith("frame", F.lit(DICTIONARY_MAGIC))
    first = frames.where(leading).head(1)
    dictionary = bytes(first[0]["frame"]) if first else skippable_frame(b"")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=embedded_dictionary(dictionary))
        for batch in batches:
            records = [parse_record(reader.decompress(frame)) for frame in batch.column("frame").to_pylist()]
            columns = [
                pa.array([r["page_id"] for r in records], pa.int64()), pa.array([r["url"] for r in records], pa.string()),
                pa.array([r["payload_bytes"] for r in records], pa.int64()), pa.array([r["payload_digest"] for r in records], pa.string()),
                pa.array([r["record_type"] for r in records], pa.string()), pa.array([r["refers_to"] for r in records], pa.int64()),
                pa.array([r["payload"] for r in records], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in READ_BACK.split(", ")])

    return frames.where(~leading).mapInArrow(parse, READ_BACK)


def run_warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and report each record."""
    path = new_work_dir(spark, "warc") + "/records"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
