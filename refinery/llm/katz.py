"""Scoring texts with a Katz backoff n-gram model that is trained on the same table.

P(word | context) is the Good-Turing discounted share of the n-gram among those
of its context. For an n-gram never seen it is the context's backoff weight
times P(word | context without its first word), and so on down to single words.
Backoff weights make each context's probabilities sum to one exactly, over the
known words and one class for all unknown ones.

Texts are dealt into chunks of some million tokens. A chunk asks for the counts
of its distinct n-grams only, once each, however often they occur: the keys are
shuffled in buckets by hash, counted over all chunks, and the totals written to
a table partitioned by chunk, where each chunk finds the answers to its own keys
in their order. A frequent n-gram therefore costs a bucket one key per chunk.
Contexts that lie in one chunk alone get their backoff weights there; only those
that several chunks share are summed over the cluster. They travel in buckets too,
once per chunk, together with the texts that back off from them. Each of these
shuffles is freed before the next one starts.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.storage import file_system, freed_shuffles, stored
from refinery.session import new_work_dir
from refinery.tables import read_table

CHUNK_TOKENS = 1_000_000
BUCKET_TOKENS = 2_000_000
# Words in the longest n-grams.
ORDER = 3
# Keys of longer n-grams have so many bits more than the number of tokens: one in 2**22 shares its key with another.
SPARE_BITS = 22
# Counts above this are taken as they are.
MOST_DISCOUNTED = 5
TEXT_END = b"\n"

CHUNKS = ("chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<int>, words array<long>, tokens binary")
KEYS = "bucket int, chunk long, length int, keys binary, counts binary"
TOTALS = "chunk long, bucket int, length int, totals binary"
SCORES = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
PARTS = (f"{SCORES}, bucket int, "
         "contexts binary, mass binary, lower binary, askers binary, texts binary, times binary")
FIELDS = [column.split()[0] for column in SCORES.split(", ")]
SHARED = ("bucket", "contexts", "mass", "lower", "askers", "texts", "times")


def pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte in columns, since most are small."""
    return zlib.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 6)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).reshape(-1).view(kind)


def pack_values(values: np.ndarray) -> bytes:
    """Fractions compressed as they are, since the same ones come again and again."""
    return zlib.compress(values.tobytes(), 6)


def unpack_values(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.float64)


def tokenized(docs: DataFrame) -> DataFrame:
    """Chunks of texts: their ids and sizes, the chunk's distinct words as hashes, and each token as a place there."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0

        def start() -> None:
            nonlocal places, ids, held, sizes, tokens, waiting
            places, ids, held, sizes, tokens, waiting = defaultdict(count().__next__), [], [], [], [], 0

        def chunk() -> pa.RecordBatch:
            words = np.array([xxhash.xxh64_intdigest(word) for word in places], dtype=np.uint64).view(np.int64)
            row = {"chunk": part << 20 | number, "doc_ids": ids, "held_out": held, "sizes": sizes, "words": words,
                   "tokens": pack(np.concatenate(tokens))}
            return pa.RecordBatch.from_arrays([pa.array([value], type=kind) for value, kind in zip(row.values(), kinds)],
                                              names=list(row))

        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int64()),
                 pa.binary()]
        places = ids = held = sizes = tokens = waiting = None
        start()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or b"").lower().split()
                words.append(TEXT_END)
                tokens.append(np.fromiter(map(places.__getitem__, words), dtype=np.int32, count=len(words)))
                ids.append(doc_id)
                held.append(doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2)
                sizes.append(len(words))
                waiting += len(words)
                if waiting >= CHUNK_TOKENS:
                    yield chunk()
                    number += 1
                    start()
        if ids:
            yield chunk()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(build, CHUNKS)


class Grams:
    """The distinct n-grams of one length in a chunk.

    ``at`` gives the n-gram that ends at each token, or -1 where the text is too short for one. ``context`` and
    ``lower`` give, for each n-gram, the shorter one without its last and without its first word.
    """

    def __init__(self, keys: np.ndarray, at: np.ndarray, context: np.ndarray | None = None, lower: np.ndarray | None = None):
        self.keys, self.at, self.context, self.lower = keys, at, context, lower

    def held_by(self, tokens: np.ndarray) -> np.ndarray:
        """How often each n-gram ends at one of the tokens marked."""
        return np.bincount(self.at[tokens & (self.at >= 0)], minlength=len(self.keys))

    def longer(self, whole: np.ndarray) -> Grams:
        """The n-grams of one more word, at the tokens where ``whole`` says that there is one."""
        pairs, places = np.unique(np.roll(self.at, 1)[whole].astype(np.int64) << 32 | self.at[whole], return_inverse=True)
        at = np.full(len(self.at), -1, dtype=np.int32)
        at[whole] = places
        context, lower = (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)
        mixed = self.keys[context] * np.uint64(0x9E3779B97F4A7C15) ^ self.keys[lower]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return Grams(mixed ^ mixed >> np.uint64(32), at, context, lower)


class Chunk:
    """One chunk's texts, and their n-grams in a fixed order."""

    def __init__(self, row: dict):
        self.tokens = unpack(row["tokens"], np.int32)
        self.words = np.asarray(row["words"], dtype=np.int64).view(np.uint64)
        self.sizes = np.asarray(row["sizes"], dtype=np.int64)
        self.owners = np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)
        self.trained = ~np.asarray(row["held_out"], dtype=bool)[self.owners]

    def grams(self, order: int) -> Iterator[Grams]:
        """The n-grams of each length up to ``order``, one length at a time to save memory."""
        found = Grams(self.words, self.tokens)
        yield found
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        place = np.minimum(place, order).astype(np.int32)
        # Every text ends in the end token, which is also the context of the next one's first word.
        for length in range(2, order + 1):
            found = found.longer(place >= length - 2)
            yield found


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys, and where each bucket, an equal range of all keys, starts in it."""
    order = np.argsort(keys)
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    return order, np.concatenate([[0], np.searchsorted(keys[order], edges), [len(keys)]])


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the gaps between them, byte by byte in columns. The lowest ones can't be compressed."""
    columns = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return zlib.compress(columns[3:].tobytes(), 1) + columns[:3].tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    upper = zlib.decompressobj()
    columns = upper.decompress(packed)
    columns = np.frombuffer(upper.unused_data + columns, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).reshape(-1).view(np.uint64), dtype=np.uint64)


def chunk_keys(chunks: DataFrame, buckets: int, order: int, bits: int = 64) -> DataFrame:
    """Each chunk's distinct n-grams, one row per bucket and length.

    Words keep whole keys, longer n-grams their upper ``bits``. Twice the
    number of times that training texts hold an n-gram comes along, plus one
    if other texts hold it too.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunk = Chunk(row)
            for length, grams in enumerate(chunk.grams(order), 1):
                counts = (2 * grams.held_by(chunk.trained) + (grams.held_by(~chunk.trained) > 0)).astype(np.uint32)
                places, starts = by_bucket(grams.keys, buckets)
                keys = grams.keys[places] >> np.uint64(0 if length == 1 else 64 - bits)
                rows = [{"bucket": b, "chunk": row["chunk"], "length": length, "keys": pack_keys(keys[s:e]),
                         "counts": pack(counts[places[s:e]])}
                        for b, (s, e) in enumerate(zip(starts[:-1], starts[1:])) if e > s]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("length", pa.int32()), ("keys", pa.binary()),
                        ("counts", pa.binary())])
    return chunks.mapInArrow(emit, KEYS)


def equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct keys in rising order: where each comes first, the place of every key among them, and their counts.

    Places take 32 bits, half of what NumPy's own ``unique`` needs.
    """
    order = np.argsort(keys, kind="stable").astype(np.int32)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)]).astype(np.int32)
    del ordered
    holders = np.diff(np.append(starts, np.int32(len(keys))))
    places = np.empty(len(keys), dtype=np.int32)
    places[order] = np.repeat(np.arange(len(starts), dtype=np.int32), holders)
    return order[starts], places, holders


def count_bucket(rows: pa.Table) -> pa.Table:
    """Adds up one bucket's counts and answers each chunk.

    An answer is four times the total. Its two lowest bits mark the chunk that a
    key belongs to first, and keys whose backoff weight no other chunk can ask
    for: those that it alone has, and those that only training texts hold, in
    which every n-gram is known. A last row without a chunk tells how many keys
    have each small count, how many are known, and their sum.
    """
    keys = [unpack_keys(part) for part in rows.column("keys").to_pylist()]
    edges = np.cumsum([0] + [len(part) for part in keys])
    keys = np.concatenate(keys)
    counts = np.concatenate([unpack(x, np.uint32) for x in rows.column("counts").to_pylist()])
    first, places, holders = equal_keys(keys)
    totals = np.bincount(places, counts >> 1).astype(np.int64)
    asked = np.bincount(places, counts & 1) > 0
    answers = (totals << 2 | ((holders == 1) | ~asked))[places]
    answers[first] |= 2
    small = np.bincount(totals[totals <= MOST_DISCOUNTED + 1], minlength=MOST_DISCOUNTED + 2)
    summary = np.concatenate([small, [(totals > 0).sum(), totals.sum()]]).astype(np.int64)
    spans = list(zip(edges[:-1], edges[1:]))
    same = lambda name, kind: pa.array([rows.column(name)[0].as_py()] * (len(spans) + 1), kind)
    return pa.table({
        "chunk": pa.array([*rows.column("chunk").to_pylist(), -1], pa.int64()),
        "bucket": same("bucket", pa.int32()),
        "length": same("length", pa.int32()),
        "totals": pa.array([*(pack(answers[s:e]) for s, e in spans), summary.tobytes()], pa.binary()),
    })


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """The factor for each count up to the highest discounted one, and 1 for count zero and the first count above.

    Good-Turing estimates as Katz scales them; where too few counts make them
    useless, half a count is taken off instead.
    """
    r = np.arange(1, MOST_DISCOUNTED + 1)
    n = counts_of_counts.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (MOST_DISCOUNTED + 1) * n[MOST_DISCOUNTED + 1] / n[1]
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond)
    usable = np.isfinite(factors) & (factors > 0) & (factors < 1)
    return np.concatenate([[1.0], np.where(usable, factors, (r - 0.5) / r), [1.0]])


def pack_contexts(owners: np.ndarray, keys: np.ndarray, context: np.ndarray, mass: np.ndarray, lower: np.ndarray,
                  buckets: int) -> list[dict]:
    """A chunk's contexts that have a mass or are backed off from, one row per bucket.

    ``context`` gives the one that each token backs off from, or -1, and
    ``owners`` the token's text. Contexts are in the order of their keys, and
    the texts that ask for them in the order of contexts.
    """
    asks = context >= 0
    used = mass > 0
    used[context[asks]] = True
    used = np.flatnonzero(used)
    order, starts = by_bucket(keys[used], buckets)
    used = used[order]
    place = np.empty(len(keys), dtype=np.int64)
    place[used] = np.arange(len(used))
    pairs, times = np.unique(place[context[asks]] << 32 | owners[asks], return_counts=True)
    asked, texts = pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)
    askers, first = np.bincount(asked, minlength=len(used)).astype(np.int32), np.searchsorted(asked, starts)
    return [{"bucket": b, "contexts": pack_keys(keys[used[s:e]]), "mass": pack_values(mass[used[s:e]]),
             "lower": pack_values(lower[used[s:e]]), "askers": pack(askers[s:e]), "texts": pack(texts[i:j]),
             "times": pack(times[i:j].astype(np.int32))}
            for b, (s, e, i, j) in enumerate(zip(starts[:-1], starts[1:], first[:-1], first[1:])) if e > s]


def back_off(rows: pa.Table) -> pa.Table:
    """One bucket's texts as they are, and what the weights of its contexts add to the score of each text."""
    packed = rows.column("contexts").is_valid()
    texts, rows = rows.filter(pc.invert(packed)).select(FIELDS), rows.filter(packed)
    if not rows.num_rows:
        return texts
    keys = [unpack_keys(part) for part in rows.column("contexts").to_pylist()]
    edges = np.cumsum([0] + [len(part) for part in keys])
    _, places, _ = equal_keys(np.concatenate(keys))
    mass, lower = (np.bincount(places, np.concatenate([unpack_values(part) for part in rows.column(name).to_pylist()]))
                   for name in ("mass", "lower"))
    # A context without n-grams in training has weight one, whose logarithm adds nothing.
    weights = np.log10((1 - mass) / (1 - lower))[places]
    found, sums = [], []
    # Askers are unpacked one chunk at a time, since many texts may ask for a frequent context.
    for at, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        first_row, askers, owners, times = (rows.column(name)[at].as_py() for name in ("row", "askers", "texts", "times"))
        owners, asked = np.unique(unpack(owners, np.int32), return_inverse=True)
        found.append(owners.astype(np.int64) + first_row)
        sums.append(np.bincount(asked, np.repeat(weights[start:end], unpack(askers, np.int32)) * unpack(times, np.int32)))
    added = {"row": np.concatenate(found), "score": np.concatenate(sums)}
    blank = pa.nulls(len(added["row"]))
    return pa.concat_tables([texts, pa.table([pa.array(added[f.name], f.type) if f.name in added else blank.cast(f.type)
                                              for f in texts.schema], schema=texts.schema)])


def score_chunks(chunks: DataFrame, folder: str, buckets: int, summaries: np.ndarray) -> DataFrame:
    """Scores each chunk's texts as far as it can alone, given the summary of each length of n-gram.

    Gives rows of two kinds: texts, dealt over the buckets, with what doesn't
    need other chunks' backoff weights; and the contexts shared with other chunks, packed by bucket. Of
    each context these tell, for its weight, parts of the probability that it
    gives to the n-grams seen and to the same words without the context's first
    word, and which texts back off from it how often.
    """
    # Of all n-grams, few are contexts that texts back off from.
    shared_buckets = buckets // 4 + 4
    known_words, tokens = int(summaries[0][-2]), int(summaries[0][-1])
    factors = [discounts(summary) for summary in summaries]
    small = np.arange(MOST_DISCOUNTED + 2)
    kept = tokens - ((1 - factors[0]) * small * summaries[0][:MOST_DISCOUNTED + 2]).sum()
    unknown = 1 - kept / (tokens + 1)

    def answered(system: fs.FileSystem, path: str, chunk: Chunk) -> Iterator[tuple[Grams, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the chunk's n-grams, their totals, and whether it is the first to hold them and the only one."""
        found = pq.read_table(path, filesystem=system, partitioning=None).sort_by("bucket").to_pylist()
        for length, grams in enumerate(chunk.grams(len(summaries)), 1):
            order, _ = by_bucket(grams.keys, buckets)
            # There are no rows where all texts are too short for such n-grams.
            parts = [unpack(row["totals"], np.int64) for row in found if row["length"] == length]
            answers = np.empty(len(order), dtype=np.int64)
            answers[order] = np.concatenate([np.empty(0, np.int64), *parts])
            yield grams, answers >> 2, answers & 2 > 0, answers & 1 > 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunk = Chunk(row)
            found = answered(system, f"{root}/chunk={row['chunk']}", chunk)
            texts, first_row = len(chunk.sizes), row["chunk"] << 24
            per_text = lambda values: np.bincount(chunk.owners, values, texts)
            shorter, count, _, only = next(found)
            base = np.log10((count + 1) / (tokens + known_words + 1))
            known, base = (count > 0)[chunk.tokens], base[chunk.tokens]
            # Of each n-gram: its discounted share, and its logarithm with the backoff weights known here.
            share = np.where(count > 0, factors[0][np.minimum(count, MOST_DISCOUNTED + 1)] * count / (tokens + 1), unknown)
            logs = np.log10(share)
            scores, backed = logs[chunk.tokens], []
            for factor, (grams, times, first, alone) in zip(factors[1:], found):
                keys = shorter.keys
                seen, contexts = times > 0, len(count)
                longer = factor[np.minimum(times, MOST_DISCOUNTED + 1)] * times / (count[grams.context] + 1)
                mine = seen & first
                mass = np.bincount(grams.context[mine], longer[mine], contexts)
                lower = np.bincount(grams.context[mine], share[grams.lower[mine]], contexts)
                weight = np.where(only, np.log10((1 - mass) / (1 - lower)), 0.0)
                logs = np.where(seen, np.log10(np.where(seen, longer, 1.0)), weight[grams.context] + logs[grams.lower])
                here = grams.at >= 0
                scores[here] = logs[grams.at[here]]
                # The context that each token backs off from, if others may have a part in its weight.
                context = np.full(len(here), -1, dtype=np.int32)
                context[here] = np.where(seen | only[grams.context] | (count == 0)[grams.context], -1, grams.context)[grams.at[here]]
                # A longer n-gram that was seen ends the search before it gets to shorter contexts.
                ended = here.copy()
                ended[here] = seen[grams.at[here]]
                for _, earlier, *_ in backed:
                    earlier[ended] = -1
                backed.append((keys, context, np.where(only, 0.0, mass), np.where(only, 0.0, lower)))
                shorter, count, only, share = grams, times, alone, longer
            yield batch_of(row=np.arange(texts) + first_row, doc_id=row["doc_ids"], held_out=row["held_out"],
                           n_tokens=chunk.sizes, n_known=per_text(known).astype(np.int64),
                           base_score=per_text(base), score=per_text(scores), bucket=np.arange(texts) % shared_buckets)
            for shared in backed:
                rows = pack_contexts(chunk.owners, *shared, shared_buckets)
                yield batch_of(row=[first_row] * len(rows), **{name: [row[name] for row in rows] for name in SHARED})

    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = {name: kinds[kind] for name, kind in (column.split() for column in PARTS.split(", "))}

    def batch_of(**columns) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        arrays = [pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind) for name, kind in fields.items()]
        return pa.RecordBatch.from_arrays(arrays, names=list(fields))

    return chunks.mapInArrow(score, PARTS)


def text_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Each text's log10 probability under a model of the training texts, and under single words with one added.

    ``order`` is the number of words in the longest n-grams, at least one.
    Texts whose id's CRC-32 leaves 2 when divided by 7 are held out from
    training. Words are separated by ASCII white space, A-Z count as a-z, and
    every text ends in an end token, so a missing or empty one has one token.
    Rows without ``doc_id`` are trained on, repeated rows count as often as
    they occur, and an empty table gives no rows.
    """
    chunks = stored(tokenized(docs), "model_chunks")
    size = chunks.agg(F.sum(F.expr("aggregate(sizes, 0L, (sum, size) -> sum + size)"))).first()[0]
    if not size:
        return docs.sparkSession.createDataFrame([], "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                                     "train_tokens long, base_score double, score double")
    buckets = int(size // BUCKET_TOKENS) + 4
    folder = new_work_dir(docs.sparkSession, "model_counts")
    bits = min(64, int(size).bit_length() + SPARE_BITS)
    counted = chunk_keys(chunks, buckets, order, bits).groupBy("bucket", "length").applyInArrow(count_bucket, TOTALS)
    with freed_shuffles(docs.sparkSession):
        counted.repartition("chunk").write.partitionBy("chunk").parquet(folder)
    found = docs.sparkSession.read.parquet(folder).where("chunk = -1").select("length", "totals").collect()
    summaries = np.zeros((order, MOST_DISCOUNTED + 4), dtype=np.int64)
    for part in found:
        summaries[part["length"] - 1] += np.frombuffer(part["totals"], np.int64)
    parts = score_chunks(chunks, folder, buckets, summaries).groupBy("bucket").applyInArrow(back_off, SCORES)
    # Each text has one row with all its columns, the others only add to its score.
    texts = parts.groupBy("row").agg(*[F.max(name).alias(name) for name in FIELDS[1:-1]], F.sum("score").alias("score"))
    with freed_shuffles(docs.sparkSession):
        texts = stored(texts, "model_scores")
    train_tokens = F.lit(int(summaries[0][-1])).cast("long").alias("train_tokens")
    return texts.select("doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score")


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents scored by a trigram model of six sevenths of them."""
    return text_scores(read_table(spark, base_dir, "documents"))
