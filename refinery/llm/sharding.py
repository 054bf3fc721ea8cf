"""Dealing documents into shards of near-equal bytes by best-fit-decreasing bin packing.

Equal texts form an indivisible group. Groups enter in decreasing order of
size, each the shard with the least room that still holds it, found through a
balanced tree of the shards' free space. For a given number of shards, the
capacity is the smallest one that needs no further shard.

Packing is sequential, but groups of equal size are interchangeable. So it works
on a table of sizes and how many groups have each. As the sizes differ, their
number is at most the square root of twice the table's bytes. Spark then numbers
the groups of each size and looks up which shard takes which numbers.
"""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.running import join_by_key, with_sum_before
from refinery.llm.storage import stored
from refinery.tables import read_table

SHARDS = 8
# The capacity found is within this share of the smallest one.
CAPACITY_STEP = 1e-4


class FreeSpace:
    """Shards by free space in a treap, a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root: list | None = None  # [key, priority, left, right], key = (free space, shard)
        self.random = random.Random(0)

    def _split(self, node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, left: list | None, right: list | None) -> list | None:
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._merge(left[3], right)
            return left
        right[2] = self._merge(left, right[2])
        return right

    def add(self, free: int, shard: int) -> None:
        left, right = self._split(self.root, (free, shard))
        self.root = self._merge(self._merge(left, [(free, shard), self.random.random(), None, None]), right)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least free space of at least ``size``."""
        node, found = self.root, None
        while node:
            if node[0] >= (size, -1):
                found, node = node[0], node[2]
            else:
                node = node[3]
        if found:
            left, rest = self._split(self.root, found)
            _, right = self._split(rest, (found[0], found[1] + 1))
            self.root = self._merge(left, right)
        return found


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int]], int]:
    """Which shard takes how many groups of each size when shards hold ``capacity``, and how many shards that takes.

    ``sizes`` are pairs of a size and its number of groups, in decreasing
    order and none above ``capacity``; the result has rows of size, shard and
    number. The tightest shard for a group stays the tightest for the next one
    of that size, so it takes as many as it holds.
    """
    space, shards, placed = FreeSpace(), 0, []
    for size, groups in sizes:
        while groups:
            free, shard = space.take(size) or (capacity, shards)
            shards = max(shards, shard + 1)
            taken = min(groups, free // size)
            placed.append((size, shard, taken))
            space.add(free - taken * size, shard)
            groups -= taken
    return placed, shards


def balanced_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Which shard takes how many groups of each size, filling ``shards`` shards as evenly as the groups allow.

    Groups above an even share get a shard of their own; the others share the
    rest, at the smallest capacity for which best-fit-decreasing needs no more.
    Takes and returns what ``best_fit_decreasing`` does.
    """
    rest, alone, total = list(sizes), [], sum(size * groups for size, groups in sizes)
    while rest and len(alone) < shards - 1 and rest[0][0] * (shards - len(alone)) >= total:
        size, groups = rest[0]
        alone.append((size, len(alone), 1))
        total -= size
        rest[:1] = [(size, groups - 1)] if groups > 1 else []
    if not rest:
        return alone
    left = shards - len(alone)
    low = max(rest[0][0], -(-total // left))
    high, placed = low, best_fit_decreasing(rest, low)
    while placed[1] > left:
        low, high = high + 1, high + max(1, int(high * CAPACITY_STEP * 16))
        placed = best_fit_decreasing(rest, high)
    while high - low > high * CAPACITY_STEP:
        middle = (low + high) // 2
        attempt = best_fit_decreasing(rest, middle)
        if attempt[1] > left:
            low = middle + 1
        else:
            high, placed = middle, attempt
    return alone + [(size, len(alone) + shard, groups) for size, shard, groups in placed[0]]


def place_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` to ``groups`` (``text_hash``, ``bytes`` and any other columns), a stored table."""
    sizes = [tuple(row) for row in groups.groupBy("bytes").count().orderBy(F.desc("bytes")).toLocalIterator()]
    runs, numbers = defaultdict(list), defaultdict(int)
    for size, shard, taken in balanced_shards(sizes, shards):
        runs[size].append((numbers[size], shard))
        numbers[size] += taken
    plan = groups.sparkSession.createDataFrame(
        [(size, numbers[size], runs[size]) for size, _ in sizes],
        "bytes long, n_rows long, _runs array<struct<start: long, shard: int>>",
    )
    numbered = stored(with_sum_before(groups, "bytes", ["text_hash"], F.lit(1), "_number"), "shard_group_numbers")
    run = F.array_max(F.filter("_runs", lambda run: run["start"] <= F.col("_number")))
    return join_by_key(numbered, "bytes", plan).withColumn("shard", run["shard"]).drop("_runs", "_number")


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot`` in it.

    Shards are numbered from 0, slots in each from 0 without gaps. Equal texts
    share a shard; a missing text counts as empty. Repeated rows each take a
    slot of their own, and rows without ``doc_id`` are dealt like others.
    Further columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digests = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard_digests",
    )
    groups = digests.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n_rows"))
    placed = place_groups(stored(groups, "shard_groups"), shards).select("text_hash", "shard", "n_rows")
    dealt = join_by_key(digests, "text_hash", stored(placed, "shard_plan")).drop("text_hash")
    numbered = with_sum_before(stored(dealt, "shard_rows"), "shard", ["doc_id", "row"], F.lit(1), "slot")
    return numbered.drop("row")


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    return assign_shards(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
