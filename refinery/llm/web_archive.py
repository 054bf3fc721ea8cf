"""Web pages in WARC files: writing them without repeated payloads, and reading them back whole.

Payloads travel as HTTP responses with chunked transfer framing. A record
longer than the limit is split: its first part opens with segment number 1,
and continuation records name it as their origin, count on, and state the
total length in the last one. Reading groups the parts by their origin, puts
them in order, checks number and length, and takes the framing off.

A page whose payload another page has too is written as a revisit that
refers to that page's response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.running import join_by_key
from refinery.llm.storage import file_system, stored
from refinery.session import new_work_dir
from refinery.tables import read_table

RECORD_BYTES = 4096
CHUNK_BYTES = 1024
# Payloads below this size are always written in full.
LEAST_REVISIT_BYTES = 0
CAPTURED_AT = "2025-01-01T00:00:00Z"

HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "origin_id string, segment_number int, total_length long, block binary"
)
PAYLOADS = ("record_id string, record_type string, target_uri string, refers_to string, stated_digest string, "
            "payload binary, payload_digest string, intact boolean")


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = (payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a body in chunked transfer framing; None if the framing is broken."""
    parts, place = [], 0
    while True:
        line_end = body.find(b"\r\n", place)
        try:
            size = int(body[place:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            size = -1
        place = line_end + 2
        if size < 0 or body[place + size:place + size + 2] != b"\r\n":
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[place:place + size])
        place += size + 2


def write_record(sink: BinaryIO, fields: dict[str, object], block: bytes) -> None:
    """Appends one record as a gzip member of its own."""
    named = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    head = f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode()
    sink.write(gzip.compress(head + block + b"\r\n\r\n", compresslevel=6, mtime=0))


def write_segments(sink: BinaryIO, fields: dict[str, object], block: bytes, limit: int = RECORD_BYTES) -> None:
    """Appends a record, in several segments if its block is longer than ``limit``."""
    if len(block) <= limit:
        write_record(sink, fields, block)
        return
    origin = fields["WARC-Record-ID"]
    starts = range(0, len(block), limit)
    for number, start in enumerate(starts, 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{origin[:-1]}:{number}>",
                      "WARC-Date": CAPTURED_AT, "WARC-Segment-Origin-ID": origin}
        last = len(block) if number == len(starts) else None
        write_record(sink, fields | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": last},
                     block[start:start + limit])


def read_records(source: BinaryIO) -> Iterator[dict[str, object]]:
    """The records of an uncompressed archive stream."""
    while line := source.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        number = lambda name: int(fields[name]) if name in fields else None
        yield {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": fields.get("warc-refers-to"), "origin_id": fields.get("warc-segment-origin-id"),
            "segment_number": number("warc-segment-number"), "total_length": number("warc-segment-total-length"),
            "block": source.read(int(fields["content-length"])),
        }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) into archives below ``folder``; one row per file.

    Of pages with equal payloads, the one with the largest ``page_id`` becomes
    the response and the others revisit it. Each attempt at a task writes a
    file of its own, and only finished tasks' files are listed.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    keyed = stored(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                     F.sha1(payload).alias("_sha1"), F.monotonically_increasing_id().alias("row")),
        "archive_pages",
    )
    owners = keyed.groupBy("_sha1").agg(
        F.max(F.struct("page_id", "row")).alias("owner"), F.count(F.lit(1)).alias("n_rows")
    )
    owner = F.when(F.length("payload") >= LEAST_REVISIT_BYTES, F.col("owner"))
    rows = join_by_key(keyed, "_sha1", stored(owners, "archive_payloads")).select(
        "page_id", "url", "payload", "row", owner.alias("owner")
    )

    def record_id(page_id: int | None, row: int) -> str:
        return f"<urn:page:{'' if page_id is None else page_id}:{row}>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, sink = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            if sink is None and batch.num_rows:
                system, path = file_system(uri)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                sink = system.open_output_stream(path, compression=None)
            for values in zip(*batch.columns):
                page_id, url, content, row, owner = (value.as_py() for value in values)
                fields = {
                    "WARC-Type": "response", "WARC-Record-ID": record_id(page_id, row), "WARC-Date": CAPTURED_AT,
                    "WARC-Target-URI": url and "%20".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest(content)}",
                    "Content-Type": "application/http; msgtype=response",
                }
                if owner and owner["row"] != row:
                    fields |= {"WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE,
                               "WARC-Refers-To": record_id(owner["page_id"], owner["row"])}
                    write_record(sink, fields, HTTP_HEAD)
                else:
                    write_segments(sink, fields, HTTP_HEAD + chunked(content))
        if sink:
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array([uri])], names=["path"])

    return stored(rows.mapInArrow(write, "path string"), "archive_files")


def archive_records(files: DataFrame) -> DataFrame:
    """All records of the archives listed in ``files``, one task per file."""
    kinds = {"segment_number": pa.int32(), "total_length": pa.int64(), "block": pa.binary()}
    schema = pa.schema([(column.split()[0], kinds.get(column.split()[0], pa.string())) for column in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (path for batch in batches for path in batch.column("path").to_pylist()):
            system, path = file_system(uri)
            rows, size = [], 0
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                for record in read_records(source):
                    rows.append(record)
                    size += len(record["block"])
                    if size > 1 << 22 or len(rows) == 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def reassembled(records: DataFrame) -> DataFrame:
    """Records with their whole blocks; a block is missing where segments are missing or the length is wrong.

    Only segmented records are shuffled, by the record that their segments name as origin.
    """
    part = F.col("segment_number").isNotNull()
    fields = ("record_type", "target_uri", "payload_digest", "refers_to")
    segmented = (
        records.where(part)
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            *(F.max(F.when(F.col("origin_id").isNull(), F.col(name))).alias(name) for name in fields),
            F.max("total_length").alias("total_length"),
            F.sort_array(F.collect_list(F.struct("segment_number", "block"))).alias("parts"),
        )
    )
    counted = F.col("parts.segment_number") == F.sequence(F.lit(1), F.size("parts"))
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: total + F.length(x["block"]))
    whole = F.when(counted & (length == F.col("total_length")), F.col("parts.block"))
    kept = ("record_id", *fields)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [parts and b"".join(parts) for parts in (value.as_py() for value in batch.column("blocks"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(blocks, pa.binary())], names=[*kept, "block"]
            )

    joined = segmented.select(*kept, whole.alias("blocks")).mapInArrow(
        join, ", ".join(f"{name} string" for name in kept) + ", block binary"
    )
    return records.where(~part).select(*kept, "block").unionByName(joined)


def payloads(records: DataFrame) -> DataFrame:
    """The payload of each whole response without its framing, its own digest, and whether that is the stated one.

    A revisit has no payload of its own.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = []
            for kind, block in zip(batch.column("record_type").to_pylist(), batch.column("block")):
                head, _, body = (block.as_py() or b"").partition(b"\r\n\r\n")
                framed = b"transfer-encoding: chunked" in head.lower()
                contents.append(None if kind == "revisit" or not head else unchunked(body) if framed else body)
            digests = [None if content is None else digest(content) for content in contents]
            stated = batch.column("payload_digest")
            intact = [kind == "revisit" or found is not None and found == given for kind, found, given in
                      zip(batch.column("record_type").to_pylist(), digests, stated.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("record_id", "record_type", "target_uri", "refers_to")), stated,
                 pa.array(contents, pa.binary()), pa.array(digests, pa.string()), pa.array(intact, pa.bool_())],
                names=[column.split()[0] for column in PAYLOADS.split(", ")],
            )

    return records.mapInArrow(decode, PAYLOADS)


def archive_roundtrip(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` as archives and lists what the archives hold for each page.

    A missing html is an empty payload. Repeated rows are records of their own,
    and an empty table gives no archives and no rows. ``payload_bytes`` and
    ``payload_digest`` describe the full payload, for a revisit that of the
    response it refers to; they are missing for a damaged record.
    """
    records = reassembled(archive_records(write_archives(pages, folder)))
    found = stored(payloads(records).withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload"),
                   "archive_contents")
    page = lambda record: F.split(record, "[:>]")[2]
    responses = found.where("record_type = 'response'").withColumn("intact_digest", F.when(F.col("intact"), F.col("payload_digest")))
    kept = responses.select(F.col("record_id").alias("_id"), F.col("payload_bytes").alias("_bytes"),
                            F.col("intact_digest").alias("_digest"))
    revisits = found.where("record_type = 'revisit'").join(kept, F.col("refers_to") == F.col("_id"), "left").select(
        "record_id", "record_type", "refers_to", F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest")
    )
    listed = responses.select(
        "record_id", "record_type", "refers_to", "payload_bytes", F.col("intact_digest").alias("payload_digest")
    ).unionByName(revisits)
    number = lambda record: F.nullif(page(record), F.lit("")).cast("long")
    return listed.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         number(F.col("refers_to")).alias("refers_to"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives below the shared folder, and read back."""
    return archive_roundtrip(read_table(spark, base_dir, "pages"), new_work_dir(spark, "archives"))
