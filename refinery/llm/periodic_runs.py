"""Stretches of words that repeat with a fixed period, found through a grammar of the texts.

The word ids of many texts are compressed together by replacing repeated pairs
of neighbours with new symbols (Re-Pair), until every text is one symbol. A run
of repeated words lies across the inner boundary of some symbol. Each distinct
symbol is searched once; what is found holds at all of its places, and the
longest stretches that these findings give are the runs.

Pairs are replaced in rounds that treat all texts at once. Of two overlapping
pairs the more frequent one goes first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.llm.slices import text_slices

MIN_LENGTH, MIN_EXPONENT = 6, 4
# Texts share a grammar until they reach so many bytes; a longer text has one of its own.
GRAMMAR_BYTES = 1 << 22

RUN_FIELDS = ("start", "length", "period")
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in RUN_FIELDS]))
ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN_FIELDS]))


def pairs_to_replace(symbols: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Places of pairs that don't overlap: those more frequent than the pairs beside them.

    ``joined`` tells whether a symbol and the next belong to one text. Counts
    compare by their number of binary digits and then by a hash, so that every
    round shortens the texts by a constant share.
    """
    code = symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    code ^= code >> np.uint64(29)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    bits = len(symbols).bit_length()
    bucket = (code >> np.uint64(64 - bits)).astype(np.int64)
    digits = np.frexp(np.bincount(bucket[joined], minlength=1 << bits))[1].astype(np.uint64)
    rank = np.where(joined, digits[bucket] << np.uint64(56) | code >> np.uint64(8) | np.uint64(1), np.uint64(0))
    # A repeated symbol gives a stretch of equal pairs, of which every second one is replaced.
    first = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
    height = np.concatenate([[0], rank[first], [0]]).astype(np.uint64)
    peak = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:])
    sizes = np.diff(np.append(first, len(rank)))
    inner = np.arange(len(rank)) - np.repeat(first, sizes)
    return np.flatnonzero(np.repeat(peak, sizes) & (inner % 2 == 0))


def equal_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values two arrays of the same length share."""
    done, step = 0, 64
    while done < len(one):
        differ = one[done:done + step] != other[done:done + step]
        place = int(differ.argmax())
        if differ[place]:
            return done + place
        done, step = done + len(differ), step * 4
    return len(one)


def crossing_runs(
    words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, min_length: int, exponent: int
) -> list[tuple[int, int, int, int]]:
    """(symbol, start, end, period) of the runs that hold the words on both sides of a symbol's ``middle``.

    Such a run has two periods or more on one side of the boundary. Most other
    periods fail one of three comparisons there.
    """
    periods = np.where(end - start >= min_length, (end - start) // exponent, 0)
    symbol = np.repeat(np.arange(len(start)), periods)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    begin, cut, limit = start[symbol], middle[symbol], end[symbol]
    candidates = []
    for fits, anchor, farthest in (
        (cut + 2 * period <= limit, cut - 1, cut + period - 1),
        (cut - 2 * period >= begin, cut - period - 1, cut - 2 * period),
    ):
        places = np.flatnonzero(fits)
        for compared in (anchor, anchor + 1, farthest):
            one = compared[places]
            places = places[words[one] == words[one + period[places]]]
        candidates.append(np.stack([symbol[places], period[places], anchor[places]]))
    found, of_symbol, last = [], [], -1
    both = np.concatenate(candidates, axis=1)
    for owner, step, anchor in both[:, np.lexsort(both[:2][::-1])].T.tolist():
        if owner != last:
            of_symbol, last = [], owner
        # Within a run, a multiple of its period gives that run again.
        if any(step % known == 0 and left <= anchor and anchor + step < right for left, right, known in of_symbol):
            continue
        low, high = int(start[owner]), int(end[owner])
        left = anchor - equal_length(words[low:anchor][::-1], words[low + step:anchor + step][::-1])
        right = anchor + step + equal_length(words[anchor:high - step], words[anchor + step:high])
        if right - left >= max(min_length, exponent * step):
            of_symbol.append((left, right, step))
            found.append((owner, left, right, step))
    return found


def longest_stretches(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The stretches as (start, length, period) rows by start and period, without those inside another of their period."""
    if not len(start):
        return np.zeros((0, 3), dtype=np.int64)
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (end.max() + 1)
    kept = np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])
    rows = np.stack([start, end - start, period], axis=1)[kept]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def find_runs(
    words: np.ndarray, sizes: np.ndarray, min_length: int = MIN_LENGTH, exponent: int = MIN_EXPONENT
) -> np.ndarray:
    """All runs in texts laid end to end, as (start, length, period) rows.

    ``words`` holds word ids from 0, ``sizes`` the number of words of each
    text. A run is a stretch with smallest period p, at least ``min_length``
    and ``exponent`` times p long, that can't grow without losing the period;
    ``exponent`` is at least 4.
    """
    total = len(words)
    symbols, starts = words.astype(np.uint64), np.append(np.arange(total), total)
    joined = np.ones(max(total - 1, 0), dtype=bool)
    ends = np.cumsum(sizes)
    joined[ends[(ends > 0) & (ends < total)] - 1] = False
    fresh = int(words.max()) + 1 if total else 0
    found = []
    while joined.any():
        places = pairs_to_replace(symbols, joined)
        pairs = symbols[places] << np.uint64(32) | symbols[places + 1]
        _, example, name = np.unique(pairs, return_index=True, return_inverse=True)
        one = places[example]
        runs = crossing_runs(words, starts[one], starts[one + 1], starts[one + 2], min_length, exponent)
        if runs:
            symbol, left, right, period = np.array(runs).T
            # Every place of a searched symbol has the runs of its first one.
            uses = np.argsort(name, kind="stable")
            before = np.searchsorted(name[uses], symbol)
            repeats = np.bincount(name)[symbol]
            which = np.repeat(np.arange(len(symbol)), repeats)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
            shift = starts[places[uses[before[which] + nth]]] - starts[one[symbol[which]]]
            found.append(np.stack([left[which] + shift, right[which] + shift, period[which]]))
        symbols[places] = (fresh + name).astype(np.uint64)
        fresh += len(example)
        kept = np.ones(len(symbols), dtype=bool)
        kept[places + 1] = False
        symbols, starts = symbols[kept], starts[np.append(kept, True)]
        joined = np.delete(joined, places)
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    return longest_stretches(*np.concatenate(found, axis=1))


def collapsed_texts(texts: list[bytes | None], min_length: int, exponent: int) -> Iterator[tuple[list[dict], bytes]]:
    """Per text its runs, and its words joined by spaces with one period left of each run."""
    known = defaultdict(count().__next__)
    split = [text.split() if text else [] for text in texts]
    sizes = np.array([len(words) for words in split], dtype=np.int64)
    ids = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=int(sizes.sum()))
    runs = find_runs(ids, sizes, min_length, exponent)
    starts = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(runs[:, 0], np.append(starts, len(ids)))
    for words, start, first, last in zip(split, starts, bounds[:-1], bounds[1:]):
        own = runs[first:last] - np.array([start, 0, 0])
        if len(own):
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = compress(words, np.cumsum(change)[:-1] == 0)
        yield [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()], b" ".join(words)


def with_runs(
    docs: DataFrame, *columns: str, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """The columns ``columns`` of ``docs``, with the periodic ``runs`` of ``text`` and the ``collapsed`` text.

    Words are what lies between ASCII white space, numbered from 0. ``runs``
    lists start, length and period in words; ``collapsed`` joins by single
    spaces the words outside runs and each run's first period. A missing,
    empty or blank text has no runs and collapses to the empty text. Repeated
    rows are treated alike, an empty table gives no rows, and columns named
    like the new ones are replaced. A task holds one whole text at a time, and
    about a hundred bytes for each of its words.
    """
    columns = [name for name in columns if name not in ("runs", "collapsed")]
    rows = docs.select(*columns, F.col("text").cast("string").cast("binary").alias("_bytes"))
    schema = rows.drop("_bytes").schema.add("runs", RUNS).add("collapsed", "binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_bytes", GRAMMAR_BYTES):
                found = list(collapsed_texts(part.column("_bytes").to_pylist(), min_length, min_exponent))
                runs = pa.array([runs for runs, _ in found], ARROW_RUNS)
                texts = pa.array([text for _, text in found], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], runs, texts], names=[*columns, "runs", "collapsed"])

    return rows.mapInArrow(search, schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; a document without runs has nulls there. ``exponent_milli`` is the
    length in thousandths of the period.
    """
    found = with_runs(docs, "doc_id")
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("a"), (-r["period"]).alias("b")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[name] for name in RUN_FIELDS]), F.lit("\n")))
    return found.withColumn("_top", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.expr("-_top.a").alias("start"),
        F.col("_top.length").alias("length"),
        F.expr("-_top.b").alias("period"),
        F.expr("1000 * _top.length div -_top.b").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
