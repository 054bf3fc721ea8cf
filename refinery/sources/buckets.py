"""Tables stored in buckets by the hash of a key, so that new rows meet only the buckets they fall into.

Both kinds of table lay rows out as ``v=<n>/bucket=<b>`` and are written one version at a time:

* a *table of distinct rows* is the union of its versions, each of which holds the rows that it added;
* a *merged table* has one row per key. A version holds the buckets that it rewrote, and its manifest names, for
  every bucket, the version that holds it now.

A version counts once its write is complete, and writing it again replaces it, so a step that failed part-way can be
redone. How many buckets a table has is fixed by its first write: use more for larger tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.sources import files, snapshots

BUCKETS = 32
BUCKET = "bucket"


def _bucket(key: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def _touched(rows: DataFrame) -> list[int]:
    """The buckets that rows fall into: no more values than the table has buckets."""
    return [row[BUCKET] for row in rows.select(BUCKET).distinct().collect()]


def _read(spark: SparkSession, root: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of some version or bucket folders below ``root``, with their bucket."""
    if not paths:
        return spark.createDataFrame([], schema).withColumn(BUCKET, F.lit(None).cast("int"))
    stored = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
    return spark.read.schema(stored).option("basePath", root).parquet(*paths).select(*stored.names)


# --- tables of distinct rows -------------------------------------------------


def rows_not_in(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``new`` (distinct rows) that ``stored`` does not hold, compared null-safe on all columns of ``new``.

    The stored table is first filtered to the rows that also occur in
    ``new`` with a semi-join whose build side is ``new``: adaptive execution
    broadcasts it when its measured size is small, so the stored table is
    scanned without being shuffled; a large ``new`` falls back to a
    sort-merge join. The final anti-join then runs between two small sides.
    """
    columns = new.columns
    renamed = new.select([F.col(c).alias(f"_n_{c}") for c in columns])
    matched = stored.join(renamed, [stored[c].eqNullSafe(renamed[f"_n_{c}"]) for c in columns], "left_semi")
    matched = matched.select([F.col(c).alias(f"_m_{c}") for c in columns])
    return new.join(matched, [new[c].eqNullSafe(matched[f"_m_{c}"]) for c in columns], "left_anti")


def add_new_rows(
    spark: SparkSession, root: str, version: int, rows: DataFrame, key: list[str] | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Store as ``version`` those of the distinct ``rows`` that no other version holds, and return them from there.

    Rows are dealt out by the hash of ``key``, all columns unless named, and
    only the stored buckets that the new rows fall into are read.
    """
    tagged = rows.withColumn(BUCKET, _bucket(key or rows.columns, buckets))
    others = [v for v in snapshots.published_versions(spark, root) if v != version]
    if others:
        held = _read(spark, root, [snapshots.version_path(root, v) for v in others], rows.schema)
        tagged = rows_not_in(tagged, held.where(F.col(BUCKET).isin(_touched(tagged))))
    path = snapshots.version_path(root, version)
    files.write_partitioned(tagged, path, BUCKET)
    return _read(spark, root, [path], rows.schema).drop(BUCKET)


def read_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """A table of distinct rows: what all complete versions added."""
    versions = snapshots.published_versions(spark, root)
    return _read(spark, root, [snapshots.version_path(root, v) for v in versions], schema).drop(BUCKET)


# --- merged tables -----------------------------------------------------------


def _manifest(spark: SparkSession, root: str, below: int | None = None) -> dict[int, int]:
    """The version that holds each bucket; one entry per bucket."""
    newest = snapshots.latest(spark, root, below)
    if newest is None:
        return {}
    return {row[BUCKET]: row["version"] for row in spark.read.schema(f"{BUCKET} int, version long").parquet(newest).collect()}


def _read_buckets(spark: SparkSession, root: str, places: dict[int, int], schema: T.StructType) -> DataFrame:
    data = f"{root}/data"
    paths = [f"{snapshots.version_path(data, version)}/{BUCKET}={bucket}" for bucket, version in places.items()]
    return _read(spark, data, paths, schema).drop(BUCKET)


def merge_rows(
    spark: SparkSession,
    root: str,
    version: int,
    rows: DataFrame,
    key: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schema: T.StructType,
    buckets: int = BUCKETS,
) -> None:
    """Publish as ``version`` the newest earlier one with ``rows`` merged in.

    ``merge`` gets the stored rows of the buckets concerned and the new rows,
    and must return at least one row for every key of either. The other
    buckets are neither read nor written. Rows without a key are left out.
    """
    rows = rows.where(F.col(key).isNotNull())
    before = _manifest(spark, root, below=version)
    touched = _touched(rows.select(_bucket([key], buckets).alias(BUCKET)))
    if touched:
        stored = _read_buckets(spark, root, {b: before[b] for b in touched if b in before}, schema)
        merged = merge(stored, rows).withColumn(BUCKET, _bucket([key], buckets))
        files.write_partitioned(merged, snapshots.version_path(f"{root}/data", version), BUCKET)
    places = before | dict.fromkeys(touched, version)
    manifest = spark.createDataFrame(list(places.items()), f"{BUCKET} int, version long")
    files.write_parquet(manifest.coalesce(1), snapshots.version_path(root, version))


def read_merged(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of a merged table."""
    return _read_buckets(spark, root, _manifest(spark, root), schema)
