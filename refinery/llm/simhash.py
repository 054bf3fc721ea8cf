"""Near-duplicate groups by SimHash, with candidate pairs found through a Golay code.

A text's fingerprint has 64 bits, and two fingerprints link when at most three
bits differ. Candidates come from the perfect binary Golay code, whose
codewords lie so that every 23-bit word is within three bits of exactly one.
A fingerprint is split into segments of 23, 23 and 18 bits. Of three segments
that hold three errors in all, at least two hold one error or none, and a
word with one error keeps the codeword of the original among the few that lie
within four bits of it. So the pair of nearest codewords of two segments in
one fingerprint is among the pairs of near codewords of the other, which
turns the search into an equality join. Pairs it finds are checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.running import join_by_key
from refinery.llm.storage import stored
from refinery.operators.clusters import connected_components
from refinery.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 3
SHINGLES_AT_ONCE = 1 << 17
ROWS_OUT = 1024

CODE_BITS, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101
SEGMENT_STARTS = (0, 23, 46)
SEGMENT_PAIRS = tuple(combinations(range(3), 2))


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a UTF-8 text's word shingles, A-Z taken as a-z; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < SHINGLE_WORDS:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(SHINGLE_WORDS))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, count = np.zeros(64, dtype=np.int64), 0
    while len(part := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), dtype="<u8")):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(part)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *keys: str) -> DataFrame:
    """The columns ``keys`` of ``docs`` and the signed 64-bit ``fingerprint`` of ``text``."""
    rows = docs.select(*keys, F.col("text").cast("string").cast("binary").alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], marks], names=[*keys, "fingerprint"])

    schema = rows.drop("text").schema.add("fingerprint", "long")
    return rows.mapInArrow(mark, schema)


def near_codeword_patterns() -> np.ndarray:
    """For each check value of the Golay code, the bit patterns that lead to the codewords within four bits.

    The first is the shortest; rows with fewer than six patterns repeat it.
    """
    checks = np.zeros(CODE_BITS, dtype=np.int64)
    value = 1
    for bit in range(CODE_BITS):
        checks[bit] = value
        value <<= 1
        if value >> CHECK_BITS:
            value ^= GENERATOR
    patterns = np.full((1 << CHECK_BITS, 6), -1, dtype=np.int64)
    for weight in range(5):
        for bits in combinations(range(CODE_BITS), weight):
            row = patterns[np.bitwise_xor.reduce(checks[list(bits)]) if bits else 0]
            row[np.argmax(row < 0)] = sum(1 << b for b in bits)
    return np.where(patterns < 0, patterns[:, :1], patterns)


def check_values(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word, as a polynomial over two elements, by the code's generator."""
    rest = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return rest


def codeword_keys(marks: np.ndarray, patterns: np.ndarray, near: bool) -> list[np.ndarray]:
    """Each fingerprint's keys: for every two segments, the numbers of their nearest codewords, or with ``near``
    those of all pairs of codewords within four bits."""
    marks = marks.view(np.uint64)
    numbers = []
    for start in SEGMENT_STARTS:
        words = (marks >> np.uint64(start) & np.uint64((1 << CODE_BITS) - 1)).astype(np.int64)
        choices = patterns[check_values(words)]
        numbers.append((words[:, None] ^ (choices if near else choices[:, :1])) >> CHECK_BITS)
    info = CODE_BITS - CHECK_BITS
    keys = [
        (number << 2 * info | numbers[a][:, :, None] << info | numbers[b][:, None, :]).reshape(len(marks), -1)
        for number, (a, b) in enumerate(SEGMENT_PAIRS)
    ]
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def _keyed(marks: DataFrame, near: bool) -> DataFrame:
    """One row per fingerprint and key."""

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = near_codeword_patterns()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_OUT):
                part = batch.column("fingerprint").slice(start, ROWS_OUT)
                rows = codeword_keys(part.to_numpy(), patterns, near)
                counts = [len(row) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows).astype(np.int32)), pa.array(np.repeat(part.to_numpy(), counts))],
                    names=["key", "fingerprint"],
                )

    return marks.select("fingerprint").mapInArrow(key, "key int, fingerprint long")


def linked_fingerprints(marks: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints that differ in one to three bits.

    ``marks`` holds every fingerprint once.
    """
    a = _keyed(marks, near=False).withColumnRenamed("fingerprint", "a")
    b = _keyed(marks, near=True).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE
    # Sorted on both sides: a hash table over keys this sparse would take far more memory than the rows.
    return a.join(b.hint("merge"), (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicate_groups(marks: DataFrame) -> DataFrame:
    """Adds ``component_id`` to ``marks`` (``doc_id``, ``fingerprint`` and any other columns): the smallest
    ``doc_id`` that links of at most three bits reach from the row, itself included.

    Rows with equal fingerprints are one class, and only classes are compared
    and linked. Rows without words all have fingerprint zero and link like any
    other. A row without ``doc_id`` takes its class's group, which is missing
    if no row of the class has an id. ``marks`` is read more than once, so
    give a stored table.
    """
    classes = stored(marks.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n_rows")
    ), "simhash_classes")
    links = stored(linked_fingerprints(classes), "simhash_links")
    nodes = links.select(F.col("a").alias("id"), F.col("a").alias("key")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("key"))
    )
    labels, _ = connected_components(nodes.distinct())
    linked = labels.withColumnRenamed("id", "fingerprint").join(classes, "fingerprint")
    groups = linked.groupBy("label").agg(F.min("first_id").alias("group_id"))
    placed = linked.join(groups, "label").select("fingerprint", "group_id")
    components = classes.join(placed, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"), "n_rows"
    )
    return join_by_key(marks, "fingerprint", stored(components, "simhash_components"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows that share this id, or have none, one stays.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "simhash_documents")
    grouped = near_duplicate_groups(stored(fingerprints(keyed, "doc_id", "_row"), "simhash_marks"))
    unnamed = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = grouped.groupBy("component_id", unnamed.alias("unnamed")).agg(first).select("first._row")
    return keyed.join(kept, "_row", "left_semi").drop("_row")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its near-duplicate group."""
    marks = stored(fingerprints(read_table(spark, base_dir, "documents"), "doc_id"), "simhash_marks")
    return near_duplicate_groups(marks).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
