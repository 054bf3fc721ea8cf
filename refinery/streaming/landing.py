"""Streaming consumers of a landing folder.

The landing folder receives one sub-folder of files per landing run. Each job
reads it with a file stream whose checkpoint records the files consumed, so a
restart resumes after the last committed micro-batch and no file is processed
twice. Outputs are published so that readers never see a half-written batch:

* quarantine uses Spark's file sink, whose commit log lists only the files of
  committed batches;
* everything else is written by ``foreachBatch`` as versioned folders keyed by
  the batch id, so a replayed batch overwrites its own version instead of
  adding a second one.

No job keeps streaming state. Whether a row is new is looked up in the rows
stored by earlier batches, of which a batch reads only the buckets that its own
rows fall into, so memory does not grow with the history.

None of the results depends on how landed files are grouped into
micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from refinery.operators import layers
from refinery.plans.refresh import merge_into_current, read_current
from refinery.schema import GOLD_SCHEMA, LANDING_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA
from refinery.sources import buckets, files, snapshots


@dataclass(frozen=True)
class StreamPaths:
    """Where the streaming jobs keep their checkpoints and published outputs, below ``root``."""

    root: str

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/_checkpoints/{job}"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def reconciliation(self) -> str:
        return f"{self.root}/run_reconciliation"

    @property
    def current(self) -> str:
        return f"{self.root}/current_listing"


def landed_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType = LANDING_SCHEMA,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landing folder as a stream of landed rows.

    ``max_files_per_trigger`` bounds each micro-batch while a backlog drains.
    """
    reader = spark.readStream.format(source_format).schema(schema).option("maxFileAge", files.MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _start(stream: DataFrame, batch_step: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch_step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _add_to_bronze(spark: SparkSession, batch: DataFrame, paths: StreamPaths, batch_id: int) -> DataFrame:
    """The batch's listing rows that bronze did not hold before, from bronze."""
    return buckets.add_new_rows(spark, paths.bronze, batch_id, layers.bronze_rows(batch))


def start_bronze(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Quarantine (CSV) and bronze (Parquet) kept current from the landing stream."""
    stream = landed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    quarantine = (
        files.csv_rows(layers.quarantine_rows(stream))
        .writeStream.format("csv")
        .options(**files.CSV_OPTIONS)
        .option("checkpointLocation", paths.checkpoint("quarantine"))
    )
    if available_now:
        quarantine = quarantine.trigger(availableNow=True)

    def add(batch: DataFrame, batch_id: int) -> None:
        _add_to_bronze(spark, batch, paths, batch_id)

    return [quarantine.start(paths.quarantine), _start(stream, add, paths.checkpoint("bronze"), available_now)]


def read_bronze(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The published bronze: every row of every committed batch."""
    return buckets.read_rows(spark, paths.bronze, LISTING_SCHEMA)


def read_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return files.read_csv(spark, paths.quarantine, LISTING_SCHEMA)


def _publish(batch_result: DataFrame, root: str, batch_id: int) -> None:
    files.write_parquet(batch_result, snapshots.version_path(root, batch_id))


def start_gold(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Gold counts kept current from the rows that each batch adds to bronze.

    The job keeps bronze as well, under the checkpoint of ``start_bronze``'s
    bronze query, and takes its place. A batch publishes the gold table before
    it plus its own counts; where that table does not cover all of bronze, as
    after a time without this job, gold is counted anew.
    """

    def refine(batch: DataFrame, batch_id: int) -> None:
        added = _add_to_bronze(spark, batch, paths, batch_id)
        before = snapshots.latest_version(spark, paths.gold, below=batch_id)
        if before != snapshots.latest_version(spark, paths.bronze, below=batch_id):
            added, before = read_bronze(spark, paths), None
        counts = layers.gold_counts(layers.normalize_silver(added))
        if before is not None:
            stored = spark.read.schema(GOLD_SCHEMA).parquet(snapshots.version_path(paths.gold, before))
            counts = layers.add_counts(stored, counts)
        _publish(counts, paths.gold, batch_id)

    stream = landed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, refine, paths.checkpoint("bronze"), available_now)


def read_gold(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = snapshots.latest(spark, paths.gold)
    if latest is None:
        return spark.createDataFrame([], GOLD_SCHEMA)
    return spark.read.schema(GOLD_SCHEMA).parquet(latest)


RECONCILIATION_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in (
        "landing_rows", "quarantined_rows", "valid_rows", "distinct_valid_rows", "repeated_rows")]
)

_PARTIAL_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("landing_rows", "quarantined_rows", "valid_rows", "distinct_valid_rows")]
)


def _row_counts(batch: DataFrame) -> DataFrame:
    missing = F.col("id").isNull()
    return batch.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("landing_rows"),
        F.count_if(missing).cast("long").alias("quarantined_rows"),
        F.count_if(~missing).cast("long").alias("valid_rows"),
        F.lit(0).cast("long").alias("distinct_valid_rows"),
    )


def _distinct_counts(batch: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return batch.groupBy("run_id").agg(
        zero.alias("landing_rows"), zero.alias("quarantined_rows"), zero.alias("valid_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_valid_rows"),
    )


def start_reconciliation(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Row accounting per landing run, exact however the runs split over micro-batches.

    Each batch writes its row counts per run and how many distinct valid rows
    of the run it was the first to bring. The rows of every run are stored in
    buckets by run, so a batch reads those of its own runs. The published
    table sums the batches per run.
    """

    def account(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("id").isNotNull()).select("run_id", *LISTING_COLUMNS).distinct()
        new = buckets.add_new_rows(spark, f"{paths.reconciliation}/rows", batch_id, rows, key=["run_id"])
        counts = _row_counts(batch).unionByName(_distinct_counts(new))
        _publish(counts, f"{paths.reconciliation}/counts", batch_id)

    stream = landed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, account, paths.checkpoint("run_counts"), available_now)


def read_reconciliation(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    root = f"{paths.reconciliation}/counts"
    parts = [snapshots.version_path(root, v) for v in snapshots.published_versions(spark, root)]
    if not parts:
        return spark.createDataFrame([], RECONCILIATION_SCHEMA)
    sums = spark.read.schema(_PARTIAL_SCHEMA).parquet(*parts).groupBy("run_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("landing_rows", "quarantined_rows", "valid_rows", "distinct_valid_rows")]
    )
    return sums.withColumn("repeated_rows", F.col("valid_rows") - F.col("distinct_valid_rows"))


def start_current_listing(
    spark: SparkSession,
    source: str,
    paths: StreamPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Current-listing table upserted by id with every batch; a replayed batch merges into the same base."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(spark, paths.current, batch, batch_id)

    stream = landed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, merge, paths.checkpoint("current_listing"), available_now)


def read_current_listing(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_current(spark, paths.current)


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to drain their input and stop."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
