"""Nearest neighbours by inner product with randomly rotated one-bit codes.

Vectors are stored in blocks. Each vector, less its block's centroid and
scaled to length one, is rotated at random and kept as one sign bit per
dimension, with its length and the inner product of the rotated vector with
its own signs. These give an estimate of any inner product whose error is
bounded with high probability. A query's few best estimates are computed
exactly first; after that only vectors whose upper bound reaches the best
exact values so far are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.storage import stored
from refinery.tables import read_table

ROTATION_SEED = 20
# How many standard deviations of the estimate's error the bounds allow.
ERROR_DEVIATIONS = 3.0
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
# Queries of a block that are compared at once; their products with a block of vectors take 4 MB.
GROUP_QUERIES = 64
NEIGHBOURS = 20
QUERY_STEP = 20

BLOCKS = "dimensions int, ids array<array<long>>, vectors binary, codes binary, scales binary, centroid binary"
QUERIES = "query_dimensions int, query_ids array<long>, query_vectors binary"


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every call with the same size."""
    random = np.random.default_rng([ROTATION_SEED, dimensions])
    q, r = np.linalg.qr(random.standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is present, not zero, and made of finite numbers only; of rows with one id, the smallest vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    vector = F.col("embedding").cast("array<float>")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(vector).alias("embedding"))


def _dealt(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` in no more partitions than blocks of ``block`` rows need, so that few blocks stay small."""
    rows = stored(rows, "vector_rows")
    return rows.coalesce(max(1, -(-rows.count() // block)))


def encode_block(vectors: np.ndarray) -> dict[str, bytes]:
    """Sign bits and correction scalars of a block of vectors."""
    centroid = vectors.mean(axis=0, dtype=np.float64)
    rest = vectors - centroid
    lengths = np.linalg.norm(rest, axis=1)
    turned = rest @ rotation(vectors.shape[1]).T
    fits = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]) / np.where(lengths > 0, lengths, 1)
    fits = np.where(fits > 0, np.minimum(fits, 1), 1)
    return {"codes": np.packbits(turned > 0, axis=1).tobytes(), "scales": np.stack([lengths, fits]).tobytes(),
            "centroid": centroid.tobytes()}


def index_blocks(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """Blocks of distinct vectors with their codes.

    Equal vectors are one entry with its ``ids_kept`` smallest ids: ties go to
    smaller ids, so no search for fewer neighbours can return another of them.
    """
    # Sorted by their hashes first, vectors are only compared number by number where these are equal.
    order = Window.partitionBy("_hash", "embedding").orderBy("vec_id")
    all_kept = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both windows use the same sorted rows; grouping by the vector would shuffle them again.
    entries = (
        vectors.withColumn("_hash", F.xxhash64("embedding"))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= ids_kept)
        .withColumn("ids", F.collect_list("vec_id").over(all_kept))
        .where(F.col("_rank") == 1)
        .select("embedding", "ids")
    )

    def block(rows: list[tuple[list[int], np.ndarray]]) -> pa.RecordBatch:
        rows.sort(key=lambda entry: entry[0][0])
        matrix = np.stack([vector for _, vector in rows]) + np.float32(0)  # -0.0 becomes 0.0
        row = {"dimensions": matrix.shape[1], "ids": [ids for ids, _ in rows], "vectors": matrix.tobytes()}
        return pa.RecordBatch.from_pylist([row | encode_block(matrix)], schema=schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for ids, vector in zip(batch.column("ids").to_pylist(), batch.column("embedding")):
                vector = vector.values.to_numpy()
                rows = waiting.setdefault(len(vector), [])
                rows.append((ids, vector))
                if len(rows) == BLOCK_VECTORS:
                    yield block(waiting.pop(len(vector)))
        for rows in waiting.values():
            yield block(rows)

    schema = pa.schema([("dimensions", pa.int32()), ("ids", pa.list_(pa.list_(pa.int64())))]
                       + [(name, pa.binary()) for name in ("vectors", "codes", "scales", "centroid")])
    return _dealt(entries, BLOCK_VECTORS).mapInArrow(build, BLOCKS)


def query_blocks(vectors: DataFrame) -> DataFrame:
    """Query vectors in blocks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                for start in range(0, rows.num_rows, BLOCK_QUERIES):
                    part = rows.slice(start, BLOCK_QUERIES)
                    values = part.column("embedding").flatten().to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), pa.array([part.column("vec_id").to_pylist()]),
                         pa.array([values.tobytes()])],
                        names=["query_dimensions", "query_ids", "query_vectors"],
                    )

    return _dealt(vectors, BLOCK_QUERIES).mapInArrow(build, QUERIES)


def search_block(queries: np.ndarray, vectors: np.ndarray, codes: bytes, scales: bytes, centroid: bytes,
                 wanted: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the block's ``wanted`` best rows and their exact inner products.

    Rows are in ascending order of their smallest ids, which settles ties.
    Estimates and exact products are computed for a group of queries at once,
    as matrix products.
    """
    size, dimensions = vectors.shape
    lengths, fits = np.frombuffer(scales).reshape(2, size)
    bits = np.unpackbits(np.frombuffer(codes, dtype=np.uint8).reshape(size, -1), axis=1, count=dimensions)
    signs = bits.astype(np.float32) * 2 - 1
    turn = rotation(dimensions).T / np.sqrt(dimensions)
    scale = (lengths / fits).astype(np.float32)
    spread = (lengths * np.sqrt(1 - fits**2) / fits * ERROR_DEVIATIONS / np.sqrt(max(1, dimensions - 1))).astype(np.float32)
    others = max(0, size - wanted)
    # How far an exact product may be off, for a query of length one.
    rounding = 1e-12 * np.linalg.norm(vectors, axis=1).max()
    for start in range(0, len(queries), GROUP_QUERIES):
        group = queries[start:start + GROUP_QUERIES]
        query_lengths = np.linalg.norm(group, axis=1)
        offsets = group @ np.frombuffer(centroid)
        estimates = (group @ turn).astype(np.float32) @ signs.T * scale
        best = np.argpartition(estimates, others, axis=1)[:, others:]
        reached = np.einsum("qvd,qd->qv", vectors[best], group).min(axis=1)
        # The last term covers the rounding of the estimates.
        limits = reached - offsets - 1e-5 * (query_lengths * lengths.max() + abs(offsets))
        estimates += query_lengths.astype(np.float32)[:, None] * spread
        near = estimates >= limits.astype(np.float32)[:, None]
        np.put_along_axis(near, best, True, axis=1)
        rows = np.flatnonzero(near.any(axis=0))
        products = group @ vectors[rows].T
        near = near[:, rows] & (products >= (reached - rounding * query_lengths)[:, None])
        for query, slack, row_products, row_near in zip(group, rounding * query_lengths, products, near):
            places = np.flatnonzero(row_near)
            if len(places) > wanted:
                found = row_products[places]
                least = np.partition(found, len(found) - wanted)[len(found) - wanted]
                places = places[found >= least - slack]
            places = rows[places]
            # Sums in a fixed order give equal vectors equal scores.
            scores = (vectors[places] * query).sum(axis=1)
            order = np.argsort(-scores, kind="stable")[:wanted]
            yield places[order], scores[order]


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each query's nearest vectors by inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``. Rows without a usable vector
    take no part, a query never finds its own id, vectors of another length
    than the query's are left out, and ties go to the smaller ``vec_id``.
    Repeated rows count once, other columns are ignored, and an empty table
    gives no rows.
    Every block of queries meets every block of vectors once; only each
    block's best rows go on to the final ranking.
    """
    blocks = stored(index_blocks(usable(vectors), neighbours + 1), "vector_blocks")
    asked = stored(query_blocks(usable(queries)), "query_blocks")
    tasks = max(1, blocks.count() * asked.count())
    # Nearly all blocks have the same dimensions: joined by that key, they would meet in one task.
    same_size = F.col("dimensions") == F.col("query_dimensions")
    pairs = blocks.hint("shuffle_replicate_nl").join(asked, same_size).repartition(tasks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            size = pair["dimensions"]
            values = np.frombuffer(pair["vectors"], dtype=np.float32).reshape(-1, size).astype(np.float64)
            asking = np.frombuffer(pair["query_vectors"], dtype=np.float32).reshape(-1, size).astype(np.float64)
            found = search_block(asking, values, pair["codes"], pair["scales"], pair["centroid"], neighbours + 1)
            rows = []
            for query_id, (places, scores) in zip(pair["query_ids"], found):
                hits = [(-score, vec_id) for place, score in zip(places, scores.tolist())
                        for vec_id in pair["ids"][place] if vec_id != query_id]
                rows += [{"query_id": query_id, "vec_id": vec_id, "score": -score}
                         for score, vec_id in sorted(hits)[:neighbours]]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
