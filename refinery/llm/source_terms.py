"""How far each source's vocabulary departs from its language's other sources, and the terms that set it apart.

Tasks point at the start of every term in an Arrow buffer of texts and sort
these pointers by the terms they point at, eight characters at a time
(multikey quicksort). Equal terms then lie side by side, and their runs give
the number of documents and the occurrences in each source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.slices import text_slices
from refinery.llm.storage import stored
from refinery.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
# Shares are counted in billionths.
SHARE_DIGITS = 9
SORTED_BYTES = 1 << 23
# About so many term counts are compared in one task, in blocks of so many cells.
COUNTS_PER_TASK, BLOCK_CELLS = 500_000, 1 << 20

# Lower case for A to Z, zero for every ASCII character that is no letter.
TERM_BYTES = np.array([b | 32 if b < 128 and chr(b).isalpha() else b if b >= 128 else 0 for b in range(256)], dtype=np.uint8)

COUNTS = "lang string, source string, term string, occurrences bigint, documents bigint"
DIVERGENCE = "lang string, source string, part string, item string, value bigint"


def sorted_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms at ``starts``, ties by place, and whether each term differs from the one before it.

    ``data`` ends with eight spare bytes. Every round sorts the slices that
    are still equal by their next eight characters.
    """
    window = np.ndarray(len(data) - 7, dtype=">u8", buffer=data, strides=(1,))
    order = np.arange(len(starts), dtype=starts.dtype)
    differs = np.zeros(len(starts), dtype=bool)
    differs[:1] = True
    open_places, depth = order.copy(), 0
    while len(open_places):
        terms = order[open_places]
        left = np.minimum(lengths[terms] - depth, 8)
        alive = left > 0
        key = np.zeros(len(terms), dtype=np.uint64)
        unused = ((8 - left[alive]) * 8).astype(np.uint64)
        key[alive] = window[starts[terms[alive]] + depth].astype(np.uint64) >> unused << unused
        del left, alive, unused
        part = np.cumsum(differs[open_places], dtype=starts.dtype)
        by = np.lexsort((key, part)) if depth else np.argsort(key, kind="stable")
        order[open_places], key = terms[by], key[by]
        differs[open_places[1:]] |= (key[1:] != key[:-1]) & (part[1:] == part[:-1])
        depth += 8
        # A slice stays open while it has several terms, one of them with characters left.
        del terms, key, by
        part = np.cumsum(differs[open_places], dtype=starts.dtype) - 1
        longer = np.bincount(part, lengths[order[open_places]] > depth)
        open_places = open_places[((longer > 0) & (np.bincount(part) > 1))[part]]
    return order, differs


def counted_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(group, term, occurrences, documents) of every term and group in texts ordered by ``groups``."""
    joined = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"", pa.large_binary()),
                                         pa.scalar(b"\0", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    raw = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    data = np.concatenate([TERM_BYTES[raw], np.zeros(8, dtype=np.uint8)])
    inside = np.concatenate([[False], data > 0])
    # Places take 32 bits wherever they fit, which halves the memory of a task.
    edges = np.flatnonzero(inside[1:] != inside[:-1]).astype(np.int32 if len(data) < 1 << 31 else np.int64)
    starts, lengths = edges[::2].copy(), edges[1::2] - edges[::2]
    del inside, edges
    order, differs = sorted_pointers(data, starts, lengths)
    document = (np.searchsorted(offsets - offsets[0], starts, side="right") - 1)[order]
    group = groups[document]
    fresh = lambda values: differs | np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]
    first = np.flatnonzero(fresh(group))
    if not len(first):
        return first, pa.array([], pa.binary()), first, first
    occurrences = np.diff(np.append(first, len(order)))
    documents = np.add.reduceat(fresh(document).astype(np.int64), first)
    sizes = lengths[order[first]]
    ends = np.cumsum(sizes, dtype=np.int64)
    letters = data[np.repeat(starts[order[first]] - ends + sizes, sizes) + np.arange(ends[-1])]
    bounds = np.concatenate([[0], ends]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return group[first], terms, occurrences, documents


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every term in every language and source; missing values count as empty text."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SORTED_BYTES):
                names, codes = {}, []
                for pair in zip(part.column("lang").to_pylist(), part.column("source").to_pylist()):
                    codes.append(names.setdefault(pair, len(names)))
                codes = np.array(codes)
                by_group = np.argsort(codes, kind="stable")
                group, terms, occurrences, documents = counted_terms(part.column("text").take(by_group), codes[by_group])
                langs, sources = (pa.array(column, pa.string()).take(pa.array(group)) for column in zip(*names))
                columns = [langs, sources, terms.cast(pa.string()), pa.array(occurrences), pa.array(documents)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "occurrences", "documents"])

    return rows.mapInArrow(count, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )


def shares(counts: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), by long division so that nothing overflows."""
    whole = np.asarray(total, dtype=np.int64) + 2 * terms
    rest, share = counts.astype(np.int64) + 2, np.zeros(counts.shape, dtype=np.int64)
    for _ in range(SHARE_DIGITS // 3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one - other) ** 2 // (one + other)


def compare_sources(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of a language over some of its terms, and each source's leading ones among these.

    ``counts`` has term, source and occurrences; ``sources`` has every source
    of the language with its ``total`` and the language's number of ``terms``.
    """
    lang = sources.column("lang")[0].as_py()
    names = sources.column("source").to_pylist()
    totals = sources.column("total").to_numpy()
    terms_of_lang = sources.column("terms")[0].as_py()
    size = len(names)
    far = np.zeros((size, size), dtype=np.int64)
    rows = []
    if counts.num_rows:
        words = counts.column("term").combine_chunks().dictionary_encode()
        term = words.indices.to_numpy()
        labels = words.dictionary.to_pylist()
        place = {name: i for i, name in enumerate(names)}
        column = np.array([place[name] for name in counts.column("source").to_pylist()])
        amount = counts.column("occurrences").to_numpy()
        by_term = np.argsort(term, kind="stable")
        bounds = np.searchsorted(term[by_term], np.arange(len(labels) + 1))
        lead = [[] for _ in names]
        step = max(BLOCK_CELLS // size, 1)
        for first in range(0, len(labels), step):
            last = min(first + step, len(labels))
            chosen = by_term[bounds[first]:bounds[last]]
            grid = np.zeros((last - first, size), dtype=np.int64)
            grid[term[chosen] - first, column[chosen]] = amount[chosen]
            by_source = shares(grid, totals, terms_of_lang)
            by_lang = shares(grid.sum(axis=1), int(totals.sum()), terms_of_lang)
            for i in range(size):
                far[i] += distance(by_source, by_source[:, i:i + 1]).sum(axis=0)
                above = np.flatnonzero((grid[:, i] > 0) & (by_source[:, i] > by_lang))
                value = distance(by_source[above, i], by_lang[above])
                if len(above) > TOP_TERMS:
                    least = np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                    above, value = above[value >= least], value[value >= least]
                found = lead[i] + [(-v, labels[first + a].encode(), labels[first + a]) for v, a in zip(value.tolist(), above)]
                lead[i] = sorted(found)[:TOP_TERMS]
        rows = [(names[i], "term", label, -value) for i in range(size) for value, _, label in lead[i]]
    rows += [(names[i], "pair", names[j], int(far[i, j])) for i in range(size) for j in range(size) if i != j]
    source, part, item, value = zip(*rows) if rows else ((), (), (), ())
    return pa.table({
        "lang": pa.array([lang] * len(rows), pa.string()), "source": pa.array(source, pa.string()),
        "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64()),
    })


def source_divergence(docs: DataFrame) -> DataFrame:
    """Per language and source: its distance from every other source, and the terms it uses far more than its language.

    A term is a run of letters; one in fewer than ``MIN_DOCUMENTS`` of a
    language's documents is left out. Distances are triangular
    discriminations between smoothed shares. ``part`` is 'pair' for distances
    and 'term' for the ``TOP_TERMS`` leading terms; ``rank`` counts from 1 by
    falling value. Missing texts, languages and sources count as empty ones;
    repeated rows count as often as they occur. A source without terms still
    has its distances, a language with one source has none, and an empty table
    gives no rows. Only the columns text, lang and source are read. A task
    holds one whole text at a time.
    """
    counts = stored(term_counts(docs), "term_counts")
    in_lang = F.sum("documents").over(Window.partitionBy("lang", "term"))
    kept = stored(
        counts.withColumn("_documents", in_lang).where(F.col("_documents") >= MIN_DOCUMENTS)
        .select("lang", "source", "term", "occurrences"),
        "kept_terms",
    )
    tasks = 1 + kept.count() // COUNTS_PER_TASK
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    terms = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sources = (
        docs.select(text("lang"), text("source")).distinct()
        .join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0, ["total", "terms"])
        .withColumn("_task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    )
    dealt = kept.withColumn("_task", F.pmod(F.xxhash64("term"), F.lit(tasks)).cast("int"))
    compared = dealt.groupBy("lang", "_task").cogroup(sources.groupBy("lang", "_task")).applyInArrow(
        compare_sources, DIVERGENCE
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (
        compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", rank)
        .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
    )


def audit_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The divergence of all sources of the documents."""
    return source_divergence(read_table(spark, base_dir, "documents"))
