"""Token ids in Arrow stream files whose batches hold fixed-length sequences and their masks.

Texts go to the files in ascending order of their ids, each ended by a
separator. Within a file the tokens form one run that is cut into sequences
of equal length; only the file's last sequence is padded, and the mask tells
padding from tokens. All batches but the last have the same number of
sequences and therefore of bytes, so the place of any sequence follows from
its number, and a memory-mapped file gives it without copying or parsing
what lies before it. Beside each file lies an index of the texts in it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.packing import read_vocabulary
from refinery.llm.storage import file_system, stored
from refinery.llm.tokens import text_encoder
from refinery.session import new_work_dir
from refinery.tables import read_table

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 64
END_ID = 2
INDEX_ROWS = 8192

MANIFEST = "part int, path string, texts long, tokens long"
DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def sequence_schema(dtype: np.dtype, length: int) -> pa.Schema:
    """A batch's columns: ids of the vocabulary's width and a mask that is true for tokens."""
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])


class TokenFileWriter:
    """Appends ids to a stream file, writing a batch whenever enough of them are there."""

    def __init__(self, sink, dtype: np.dtype, length: int = SEQUENCE_LENGTH, batch: int = BATCH_SEQUENCES):
        self.dtype, self.length, self.batch_tokens = dtype, length, length * batch
        self.schema = sequence_schema(dtype, length)
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting = bytearray()
        self.tokens = 0

    def append(self, ids: bytes) -> None:
        self.waiting += ids
        self.tokens += len(ids) // self.dtype.itemsize
        size = self.batch_tokens * self.dtype.itemsize
        while len(self.waiting) >= size:
            self._write(np.frombuffer(bytes(self.waiting[:size]), dtype=self.dtype))
            del self.waiting[:size]

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, dtype=self.dtype)
        padded[:len(ids)] = ids
        columns = (pa.array(padded), pa.array(np.arange(len(padded)) < len(ids)))
        arrays = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.stream.write_batch(pa.RecordBatch.from_arrays(arrays, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(bytes(self.waiting), dtype=self.dtype))
        self.stream.close()


class TokenFile:
    """Random access to a stream file: any sequence, or any run of tokens, by its number alone."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        source.seek(0)
        self.schema = pa.ipc.read_schema(source)
        self.first = source.tell()
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), self.schema)
        self.batch_bytes, self.batch_rows = source.tell() - self.first, batch.num_rows
        self.length = self.schema.field("ids").type.list_size
        self.number, self.batch = 0, batch

    def _batch(self, number: int) -> pa.RecordBatch:
        if number != self.number:
            self.source.seek(self.first + number * self.batch_bytes)
            self.number = number
            self.batch = pa.ipc.read_record_batch(pa.ipc.read_message(self.source), self.schema)
        return self.batch

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file's own bytes."""
        row = self._batch(number // self.batch_rows).slice(number % self.batch_rows, 1)
        ids, mask = (row.column(name).flatten() for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, size: int) -> Iterator[np.ndarray]:
        """The ``size`` tokens from ``start`` on, batch by batch."""
        per_batch = self.batch_rows * self.length
        while size > 0:
            ids = self._batch(start // per_batch).column("ids").flatten().to_numpy()
            part = ids[start % per_batch:][:size]
            yield part
            start, size = start + len(part), size - len(part)


def open_token_file(uri: str) -> TokenFile:
    """Memory-maps a local file and reads any other through its file system."""
    system, path = file_system(uri)
    return TokenFile(pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encodes ``docs`` into stream files below ``folder``, in ascending order of ``doc_id``.

    Returns one row per file, in order of ``part``. A file gets a name of its
    own in every attempt at a task, and only those of finished tasks are
    listed, so a repeated task does no harm.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        uri = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        encoder = text_encoder(vocabulary)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        texts, writer, rows = 0, None, []
        for batch in batches:
            if writer is None and batch.num_rows:
                system, path = file_system(uri)
                system.create_dir(path.rpartition("/")[0], recursive=True)
                sink, index_sink = (system.open_output_stream(f"{path}.{kind}") for kind in ("arrows", "index.arrows"))
                writer, index = TokenFileWriter(sink, encoder.dtype), pa.ipc.new_stream(index_sink, INDEX)
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                rows.append({"doc_id": doc_id.as_py(), "start": writer.tokens,
                             "n_tokens": len(ids) // encoder.dtype.itemsize})
                writer.append(ids)
                texts += 1
                if len(rows) == INDEX_ROWS:
                    index.write_batch(pa.RecordBatch.from_pylist(rows, schema=INDEX))
                    rows.clear()
        if writer is None:
            return
        if rows:
            index.write_batch(pa.RecordBatch.from_pylist(rows, schema=INDEX))
        for closing in (writer, index, sink, index_sink):
            closing.close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([uri]), pa.array([texts]), pa.array([writer.tokens])],
            names=["part", "path", "texts", "tokens"],
        )

    return stored(ordered.mapInArrow(write, MANIFEST), "token_file_manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every text in the files: its id, the tokens before it in all files, its size, and the CRC-32 of its ids
    as little-endian unsigned 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The window runs over one row per file.
    placed = manifest.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                tokens = open_token_file(f"{uri}.arrows")
                system, path = file_system(f"{uri}.index.arrows")
                with system.open_input_stream(path) as source:
                    for rows in pa.ipc.open_stream(source):
                        digests = []
                        for start, size in zip(rows.column("start").to_pylist(), rows.column("n_tokens").to_pylist()):
                            crc = 0
                            for ids in tokens.tokens(start, size):
                                crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                            digests.append(crc)
                        starts = pa.compute.add(rows.column("start"), base)
                        yield pa.RecordBatch.from_arrays(
                            [rows.column("doc_id"), starts, rows.column("n_tokens"), pa.array(digests, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    files = max(1, manifest.count())
    return placed.repartition(files).mapInArrow(read, DIGESTS)


def token_file_digests(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Writes ``docs`` as token files and reads every text back from them.

    A missing or empty text holds only the end id. Repeated rows are written as
    often as they occur; rows without ``doc_id`` come first. Further columns
    are ignored, and an empty table gives no files and no rows.
    """
    return read_token_files(write_token_files(docs, folder, vocabulary))


def encode_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token files below the shared folder, and read back."""
    folder = new_work_dir(spark, "token_files")
    return token_file_digests(read_table(spark, base_dir, "documents"), folder, read_vocabulary())
