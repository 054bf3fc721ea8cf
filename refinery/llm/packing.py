"""Packing texts into fixed-length token sequences by concatenating and cutting.

All texts, each ended by a separator, form one long token stream that is cut
every ``length`` tokens, so only the last sequence can be short. The stream's
order is that of the encoded table's partitions. A first pass encodes each
partition and keeps every text's offset within it; the partitions' totals,
summed up in order, turn these into offsets in the whole stream. A second
pass cuts each partition at the global window edges without moving any
tokens. Only windows that cross a partition boundary come in parts
("boundary records"), which ``sequences`` puts together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import stored
from refinery.llm.tokens import text_encoder
from refinery.tables import read_table

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1
ROWS_OUT = 256

ENCODED = "doc_id long, part int, part_offset long, n_tokens long, ids binary"
PIECE = "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long, ids_crc32: long>"
WINDOWS = f"sequence_id long, offset long, ids binary, pieces array<{PIECE}>"


def encode_texts(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Each text's token ids with ``end_id`` appended, and the tokens before it in its partition.

    A missing text counts as empty. Ids are little-endian unsigned integers,
    two bytes wide for vocabularies of up to 65,536 entries.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                rows = batch.slice(start, ROWS_OUT)
                ids = [encoder.encode(text.as_py()) + end for text in rows.column("text")]
                sizes = np.array([len(x) // encoder.dtype.itemsize for x in ids], dtype=np.int64)
                offsets = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(offsets),
                     pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "part_offset", "n_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def cut_windows(encoded: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The windows of ``length`` tokens, or their parts where a window crosses a partition boundary.

    One row per window part: its sequence, its offset there, its ids as
    little-endian unsigned 32-bit integers, and the pieces of texts it holds.
    """
    totals = stored(encoded.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")), "packing_totals")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the encoded table, so this window and the join's small side stay tiny.
    bases = totals.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_offset")).alias("position"), "n_tokens", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[dict] = []
        parts: list[bytes] = []
        pieces: list[dict] = []
        first = end = 0

        def close() -> None:
            if pieces:
                ready.append({"sequence_id": first // length, "offset": first % length,
                              "ids": b"".join(parts), "pieces": list(pieces)})
                parts.clear()
                pieces.clear()

        for batch in batches:
            for doc_id, position, n_tokens, raw in zip(*(column for column in batch.columns)):
                position, n_tokens, raw = position.as_py(), n_tokens.as_py(), raw.as_py()
                ids = np.frombuffer(raw, dtype=f"<u{len(raw) // n_tokens}").astype("<u4")
                if position != end:
                    close()
                start = 0
                while start < n_tokens:
                    offset = (position + start) % length
                    if not pieces:
                        first = position + start
                    size = min(length - offset, n_tokens - start)
                    piece = ids[start:start + size].tobytes()
                    parts.append(piece)
                    pieces.append({"doc_id": doc_id.as_py(), "start": start, "length": size, "doc_tokens": n_tokens,
                                   "offset": offset, "ids_crc32": zlib.crc32(piece)})
                    start += size
                    if offset + size == length:
                        close()
                    if len(ready) == ROWS_OUT:
                        yield pa.RecordBatch.from_pylist(ready, schema=schema)
                        ready.clear()
                end = position + n_tokens
        close()
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema=schema)

    piece = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset", "ids_crc32")])
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
                        ("pieces", pa.list_(piece))])
    return placed.mapInArrow(cut, WINDOWS)


def sequences(windows: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Whole sequences (``sequence_id``, ``ids``, ``pieces``), the parts of boundary windows joined in order.

    Windows that are whole already aren't shuffled. ``windows`` is read twice,
    so give a stored table.
    """
    whole = F.length("ids") == 4 * length
    joined = (
        windows.where(~whole)
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"),
            F.flatten("parts.pieces").alias("pieces"),
        )
    )
    return windows.where(whole).select("sequence_id", "ids", "pieces").unionByName(joined)


def packed_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Where every piece of every text lies: its text, its place there, its sequence and its place in that.

    Every token lies in exactly one piece. An empty or missing text is a single
    separator; repeated rows are packed as often as they occur; a missing
    ``doc_id`` stays missing. Further columns of ``docs`` are ignored, and an
    empty table gives no pieces.
    """
    encoded = stored(encode_texts(docs, vocabulary, SEPARATOR_ID), "packing_encoded")
    return (
        cut_windows(encoded, length)
        .select("sequence_id", F.explode("pieces").alias("piece"))
        .select("piece.doc_id", "piece.start", "piece.length", "piece.ids_crc32", "piece.doc_tokens",
                "sequence_id", "piece.offset")
    )


def packed_sequences(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences themselves: their token ids, and the pieces of texts they hold.

    ``ids`` are little-endian unsigned 32-bit integers. Texts are treated as in
    ``packed_pieces``.
    """
    encoded = stored(encode_texts(docs, vocabulary, SEPARATOR_ID), "packing_encoded")
    return sequences(stored(cut_windows(encoded, length), "packing_windows"), length)


def read_vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packed_pieces(read_table(spark, base_dir, "documents"), read_vocabulary())
