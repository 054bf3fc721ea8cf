"""Mixing sources so that each takes a target share of all words.

Every source's texts form one long stream of words that is cut into blocks
of fixed length. The mix is written to output shards; how many blocks each
source gives to a shard is drawn from a multinomial distribution over what
the sources still owe, so the totals meet the targets. A source's blocks are
numbered, and its n-th slot in the mix takes the block that a pseudorandom
permutation of these numbers gives for n. A source that owes more blocks than
it has starts over with another permutation, so its blocks' repeats never
differ by more than one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.running import with_sum_before
from refinery.llm.storage import stored
from refinery.tables import read_table

SEED = 7
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_BLOCKS = 1 << 14

WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: list[int], weights: list[float], limit: float = MAX_REPEATS) -> list[float]:
    """Words that each source should give so that all give as many as there are, shared out by weight.

    No source gives more than ``limit`` times its size; what it cannot give is
    shared out again among the others.
    """
    total = float(sum(sizes))
    targets, open_sources = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    while open_sources:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_sources)
        weight = sum(weights[i] for i in open_sources)
        for i in open_sources:
            targets[i] = left * weights[i] / weight
        full = [i for i in open_sources if targets[i] > limit * sizes[i]]
        if not full:
            break
        for i in full:
            targets[i] = float(limit * sizes[i])
        open_sources = [i for i in open_sources if i not in full]
    return targets


def shard_counts(quotas: list[int], shard_blocks: int = SHARD_BLOCKS, seed: int = SEED) -> Iterator[np.ndarray]:
    """Blocks per source for each output shard, drawn without owing more than is left."""
    random = np.random.default_rng(seed)
    left = np.array(quotas, dtype=np.int64)
    while left.sum():
        counts = np.zeros_like(left)
        while missing := min(shard_blocks, int(left.sum() + counts.sum())) - int(counts.sum()):
            drawn = np.minimum(random.multinomial(missing, left / left.sum()), left)
            counts += drawn
            left -= drawn
        yield counts


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` takes ``numbers``.

    A four-round Feistel network permutes the next larger range of an even
    number of bits; results outside ``size`` go through it again.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = np.uint64((1 << half) - 1)
    out = numbers.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(33) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= size
    return out.astype(np.int64)


def source_targets(sized: DataFrame) -> DataFrame:
    """``source``, its rank by code point (missing last), size in words and target; one row per source.

    The list of sources and their weights is settings-sized and passes the driver.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda row: (row["source"] is None, (row["source"] or "").encode()))
    sizes = [row["size"] for row in rows]
    targets = target_words(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(rows))])
    return sized.sparkSession.createDataFrame(
        [(row["source"], i, row["size"], target) for i, (row, target) in enumerate(zip(rows, targets))],
        "source string, source_rank int, source_size long, target double",
    )


def drawn_blocks(sources: DataFrame, seed: int = SEED, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """The mix as a list of blocks: ``shard``, ``source_rank``, ``block`` and which ``pass`` over the source it is."""
    rows = [row for row in sources.orderBy("source_rank").collect() if row["source_size"]]
    blocks = [-(-row["source_size"] // BLOCK_WORDS) for row in rows]
    # The last block of a source may be short, so counts follow the share of the source that is wanted.
    quotas = [round(row["target"] / row["source_size"] * n) for row, n in zip(rows, blocks)]
    given, plan = [0] * len(rows), []
    for shard, counts in enumerate(shard_counts(quotas, shard_blocks, seed)):
        for i, count in enumerate(counts.tolist()):
            if count:
                plan.append((shard, rows[i]["source_rank"], blocks[i], given[i], count))
                given[i] += count

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, rank, size, first, count in (row for batch in batches for row in batch.itertuples(index=False)):
            slots = np.arange(first, first + count)
            passes = slots // size
            for number in np.unique(passes):
                part = slots[passes == number] % size
                key = (seed * 1_000_003 + int(rank)) * 1_000_003 + int(number)
                yield pd.DataFrame({"shard": shard, "source_rank": rank, "block": permuted(part, int(size), key),
                                    "pass": number})

    schema = "shard int, source_rank int, source_blocks long, first long, count long"
    slots = sources.sparkSession.createDataFrame(plan, schema).repartition(max(1, min(len(plan), 10_000)))
    return slots.mapInPandas(take, "shard int, source_rank int, block long, pass int")


def mixed_pieces(docs: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` and the documents it was drawn from.

    ``docs`` needs ``row``, which tells its rows apart, ``doc_id``, ``source``
    and ``size`` in words, and must be a stored table. The mix has one row per
    piece of a text in a drawn block: ``row``, ``shard``, ``pass``, the piece's
    ``first`` word in the text and its number of ``words``. The documents come
    with ``source_size`` and ``target``.
    """
    sources = source_targets(docs)
    placed = docs.join(F.broadcast(sources), docs["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    narrow = placed.where(F.col("size") > 0).select("row", "doc_id", "source_rank", "size")
    ordered = with_sum_before(narrow, "source_rank", ["doc_id", "row"], F.col("size"), "start")
    first, last = F.col("start"), F.col("start") + F.col("size") - 1
    block_start = F.col("block") * BLOCK_WORDS
    begin = F.greatest(first, block_start)
    pieces = ordered.withColumn(
        "block", F.explode(F.sequence(F.floor(first / BLOCK_WORDS), F.floor(last / BLOCK_WORDS)))
    ).select(
        "source_rank", "block", "row", (begin - first).alias("first"),
        (F.least(last + 1, block_start + BLOCK_WORDS) - begin).alias("words"),
    )
    # The list of blocks grows with the corpus, while the plan it comes from looks small enough to broadcast.
    mix = pieces.join(drawn_blocks(sources, seed).hint("merge"), ["source_rank", "block"])
    return mix.select("row", "shard", "pass", "first", "words"), placed


def sized(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with ``size``, the number of words of ``text``, and ``row``, stored."""
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(*columns, size.alias("size"), F.monotonically_increasing_id().alias("row"))
    return stored(rows, "mixing_sizes")


def words_taken(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """How many words the mix takes from each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    A missing text counts as empty, rows without ``source`` are a source of
    their own that comes last, repeated rows are mixed as separate documents,
    and an empty table gives no rows. Further columns are ignored.
    """
    mix, placed = mixed_pieces(sized(docs, "doc_id", "source"), seed)
    kept = ("row", "doc_id", "size", "source_size", "target")
    none = placed.select(*kept, F.lit(0).alias("words"))
    taken = mix.select("row", *(F.lit(None).alias(name) for name in kept[1:]), "words")
    return (
        none.unionByName(taken)
        .groupBy("row")
        .agg(*(F.max(name).alias(name) for name in kept[1:]), F.sum("words").cast("long").alias("taken"))
        .drop("row")
    )


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix as rows of ``docs``, whose ``text`` is what the mix takes of them.

    A document that is taken as a whole several times gives as many equal
    rows; where a pass takes only some of its blocks, neighbouring ones form a
    row. White space stays as it is, behind the word it follows. Documents
    that the mix leaves out, and those without words, give none. Columns of any
    name come along unchanged.
    """
    # Columns that only come along get names of their own here.
    carried = {name: f"_kept_{name}" for name in docs.columns if name not in ("doc_id", "text", "source")}
    renamed = docs.withColumnsRenamed(carried)
    keyed = sized(renamed, *renamed.columns)
    mix, _ = mixed_pieces(keyed.select("row", "doc_id", "source", "size"), seed)
    gap = F.col("first") - F.coalesce(
        F.lag(F.col("first") + F.col("words")).over(Window.partitionBy("row", "pass").orderBy("first")), F.lit(-1)
    )
    runs = (
        mix.withColumn("_starts", F.when(gap != 0, 1).otherwise(0))
        .withColumn("_run", F.sum("_starts").over(Window.partitionBy("row", "pass").orderBy("first")))
        .groupBy("row", "pass", "_run")
        .agg(F.min("first").alias("first"), F.sum("words").alias("words"))
    )
    cuts = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("_cuts"))

    @F.pandas_udf("array<string>")
    def excerpts(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_excerpts(text, [(cut["first"], cut["words"]) for cut in own]) for text, own in zip(texts, cuts)])

    is_whole = lambda cut: (cut["first"] == 0) & (cut["words"] == F.col("size"))
    joined = keyed.join(cuts, "row").withColumns({
        "_whole": F.size(F.filter("_cuts", is_whole)), "_parts": F.filter("_cuts", lambda cut: ~is_whole(cut)),
    })
    whole = joined.where(F.col("_whole") > 0).withColumn("text", F.explode(F.array_repeat("text", F.col("_whole"))))
    part = joined.where(F.size("_parts") > 0).withColumn("text", F.explode(excerpts("text", "_parts")))
    columns = [F.col(carried.get(name, name)).alias(name) for name in docs.columns]
    return whole.select(*columns).unionByName(part.select(*columns))


def _excerpts(text: str, cuts: list[tuple[int, int]]) -> list[str]:
    """For each (first, count) the words from that number on, with the white space up to the next word.

    The text is read once, however many excerpts it gives.
    """
    wanted = {number for first, count in cuts for number in (first, first + count)}
    places = {number: match.start() for number, match in enumerate(re.finditer(WORD, text)) if number in wanted}
    places[0] = 0
    return [text[places[first]:places.get(first + count, len(text))] for first, count in cuts]


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3, repeating in the order of the sources' names."""
    return words_taken(read_table(spark, base_dir, "documents"))
