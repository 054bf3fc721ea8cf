"""Layer refresh jobs that store their tables: bronze split, silver, gold and incremental refresh.

Tables are written below a work folder: ``quarantine`` (CSV), ``bronze``
(Parquet), ``silver`` (Parquet partitioned by state) and ``gold`` (Parquet).
Each job reads its input from storage, so a failed step leaves the earlier
layers in place and a later step can be rerun alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery import tables
from refinery.operators import history, layers
from refinery.plans.sql import LAYERS_CTE, LISTING_SELECT
from refinery.schema import GOLD_SCHEMA, LANDING_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA
from refinery.session import new_work_dir
from refinery.sources import buckets, files, snapshots


@dataclass(frozen=True)
class LayerPaths:
    """Where one deployment keeps its layers, checkpoints and reports, below ``root``."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"

    @property
    def reports(self) -> str:
        return f"{self.root}/data_quality_results"


# --- the layer jobs --------------------------------------------------------


def _staged(paths: LayerPaths) -> str:
    return f"{paths.root}/_staging/landed"


def _refreshed_log(paths: LayerPaths) -> str:
    return f"{paths.root}/refreshed_batches"


def _refreshed_landings(paths: LayerPaths) -> str:
    return f"{paths.root}/refreshed_landings"


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log of appended rows, empty before its first entry."""
    if snapshots.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def split_landed(
    spark: SparkSession,
    source: str,
    paths: LayerPaths,
    source_format: str = "json",
    schema: T.StructType = LISTING_SCHEMA,
) -> int | None:
    """Split everything landed since the last recorded refresh into quarantine (CSV) and bronze (Parquet).

    A file stream with a checkpoint copies each batch of new files to a staged
    folder of its own, so a replayed batch replaces only itself. Both outputs
    are then rebuilt from all staged batches that ``record_refresh`` has not
    covered: rows of a run that failed at any later step are taken up again by
    the next one. Returns the newest batch, or None when nothing is waiting,
    in which case nothing is written.
    """

    json_lines = source_format == "json"

    def stage(batch: DataFrame, batch_id: int) -> None:
        rows = files.json_rows(batch.select("value"), schema) if json_lines else batch
        files.write_parquet(rows, snapshots.version_path(_staged(paths), batch_id))

    # Without an age limit of its own, Spark skips files a week older than the newest.
    stream = spark.readStream.option("maxFileAge", files.MAX_FILE_AGE)
    stream = stream.format("text") if json_lines else stream.format(source_format).schema(schema)
    query = (
        stream.load(source)
        .writeStream.foreachBatch(stage)
        .option("checkpointLocation", f"{paths.checkpoints}/landing_to_bronze")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    refreshed = _read_log(spark, _refreshed_log(paths), "batch long").agg(F.max("batch")).first()[0]
    waiting = snapshots.published_versions(spark, _staged(paths), above=refreshed)
    if not waiting:
        return None
    landed = spark.read.schema(schema).parquet(*[snapshots.version_path(_staged(paths), v) for v in waiting])
    _write_split(landed, paths)
    return waiting[-1]


def _write_split(landed: DataFrame, paths: LayerPaths) -> None:
    quarantine, bronze = layers.split_landing(landed)
    files.write_csv(quarantine, paths.quarantine)
    files.write_parquet(bronze, paths.bronze)


def record_refresh(spark: SparkSession, paths: LayerPaths, batch: int) -> None:
    """Record that every layer holds the landed batches up to ``batch``."""
    spark.createDataFrame([(batch,)], "batch long").coalesce(1).write.mode("append").parquet(_refreshed_log(paths))


def split_full_landing(spark: SparkSession, paths: LayerPaths) -> int | None:
    """Split the newest complete landing below ``paths.landing`` into quarantine and bronze.

    Each version there is a full crawl that replaces the ones before, also
    those that no refresh has taken up. Returns the version, or None when
    ``record_landing`` has it already or there is none.
    """
    version = snapshots.latest_version(spark, paths.landing)
    done = _read_log(spark, _refreshed_landings(paths), "version long").agg(F.max("version")).first()[0]
    if version is None or version == done:
        return None
    _write_split(files.read_json_lines(spark, snapshots.version_path(paths.landing, version), LISTING_SCHEMA), paths)
    return version


def record_landing(spark: SparkSession, paths: LayerPaths, version: int) -> None:
    """Record that every layer holds the full landing ``version``."""
    log = spark.createDataFrame([(version,)], "version long").coalesce(1)
    log.write.mode("append").parquet(_refreshed_landings(paths))


def consume_landing(
    spark: SparkSession,
    source: str,
    paths: LayerPaths,
    source_format: str = "json",
    schema: T.StructType = LISTING_SCHEMA,
) -> bool:
    """``split_landed`` for callers that need no later layer: what is in bronze counts as refreshed.

    Returns False, and writes nothing, when no new files have landed.
    """
    batch = split_landed(spark, source, paths, source_format, schema)
    if batch is not None:
        record_refresh(spark, paths, batch)
    return batch is not None


def refresh_silver(spark: SparkSession, paths: LayerPaths) -> None:
    """Replace silver with the normalised bronze, one directory per state."""
    bronze = spark.read.schema(LISTING_SCHEMA).parquet(paths.bronze)
    files.write_partitioned(layers.normalize_silver(bronze), paths.silver, "state")


def read_silver(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Stored silver read by its schema (state values come back exactly as written)."""
    return files.read_partitioned(spark, paths.silver, LISTING_SCHEMA)


def refresh_gold(spark: SparkSession, paths: LayerPaths) -> None:
    """Replace gold with the listing counts per (state, type) of stored silver."""
    files.write_parquet(layers.gold_counts(read_silver(spark, paths)), paths.gold)


def read_gold(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Stored gold."""
    return spark.read.schema(GOLD_SCHEMA).parquet(paths.gold)


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching exactly one table path; file streams watch globs, not single files."""
    return f"{base_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


# --- registered queries ----------------------------------------------------


def bronze_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows without an id (CSV) and store the distinct valid rows as bronze."""
    paths = LayerPaths(new_work_dir(spark, "bronze_split"))
    consume_landing(spark, table_glob(base_dir, "brewery_landing"), paths, "parquet", LANDING_SCHEMA)
    return spark.read.schema(LISTING_SCHEMA).parquet(paths.bronze)


BRONZE_SPLIT_SQL = LAYERS_CTE + "SELECT * FROM bronze"


def silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise bronze into silver stored partitioned by state; returns stored silver."""
    paths = LayerPaths(new_work_dir(spark, "silver_refresh"))
    bronze = layers.bronze_rows(tables.landing_listings(spark, base_dir))
    files.write_partitioned(layers.normalize_silver(bronze), paths.silver, "state")
    return read_silver(spark, paths)


SILVER_REFRESH_SQL = LAYERS_CTE + "SELECT * FROM silver"


def gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count stored silver per (state, type) and store it as gold; returns stored gold."""
    paths = LayerPaths(new_work_dir(spark, "gold_refresh"))
    bronze = layers.bronze_rows(tables.landing_listings(spark, base_dir))
    files.write_partitioned(layers.normalize_silver(bronze), paths.silver, "state")
    refresh_gold(spark, paths)
    return read_gold(spark, paths)


GOLD_REFRESH_SQL = LAYERS_CTE + "SELECT * FROM gold"


def gold_folder_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store gold, then load every Parquet file below the gold folder into one table."""
    paths = LayerPaths(new_work_dir(spark, "gold_folder_load"))
    gold = layers.gold_from_landing(tables.landing_listings(spark, base_dir))
    files.write_parquet(gold, paths.gold)
    return files.read_parquet_tree(spark, paths.gold, GOLD_SCHEMA)


GOLD_FOLDER_LOAD_SQL = GOLD_REFRESH_SQL


def landing_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write landed rows as JSON Lines and read them back with the declared schema."""
    path = new_work_dir(spark, "landing_json") + "/landing"
    files.write_json_lines(tables.landing_table(spark, base_dir).select(*LANDING_SCHEMA.names), path)
    return files.read_json_lines(spark, path, LANDING_SCHEMA)


LANDING_JSON_ROUNDTRIP_SQL = f"SELECT {LISTING_SELECT}, run_id, landed_at, updated_at FROM brewery_landing"


def quarantine_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantined rows as CSV with header and read them back."""
    path = new_work_dir(spark, "quarantine_csv") + "/quarantine"
    files.write_csv(layers.quarantine_rows(tables.landing_table(spark, base_dir)), path)
    return files.read_csv(spark, path, LISTING_SCHEMA)


QUARANTINE_CSV_ROUNDTRIP_SQL = f"SELECT {LISTING_SELECT} FROM brewery_landing WHERE id IS NULL"


def silver_partition_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write silver with one directory per state and read it back by its schema."""
    paths = LayerPaths(new_work_dir(spark, "silver_partitions"))
    silver = layers.silver_from_landing(tables.landing_listings(spark, base_dir))
    files.write_partitioned(silver, paths.silver, "state")
    return read_silver(spark, paths)


SILVER_PARTITION_ROUNDTRIP_SQL = SILVER_REFRESH_SQL


def partition_sizes(spark: SparkSession, silver_path: str) -> DataFrame:
    """Rows, files and bytes of each state partition of a stored silver table, from file metadata."""
    files_read = files.read_partitioned(spark, silver_path, LISTING_SCHEMA).select(
        "state", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    )
    per_file = files_read.groupBy("state", "_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")
    )
    return per_file.groupBy("state").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.sum("_size").cast("long").alias("bytes"),
    )


def silver_partition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store silver partitioned by state and report each partition's rows, files and bytes."""
    paths = LayerPaths(new_work_dir(spark, "silver_partition_sizes"))
    silver = layers.silver_from_landing(tables.landing_listings(spark, base_dir))
    files.write_partitioned(silver, paths.silver, "state")
    return partition_sizes(spark, paths.silver)


# --- current listing table -------------------------------------------------

_CURRENT_STORED = T.StructType(
    [f for f in LANDING_SCHEMA.fields if f.name in (*LISTING_COLUMNS, "updated_at", "landed_at")]
    + [T.StructField("run_id", T.LongType())]
)


def merge_into_current(spark: SparkSession, table_root: str, updates: DataFrame, version: int | None = None) -> None:
    """Upsert landed rows into the stored current-listing table, rewriting only the buckets of their ids.

    The result is published as ``version``, by default the next one; writing a
    version again merges into the same base.
    """
    if version is None:
        version = (snapshots.latest_version(spark, table_root) or 0) + 1
    buckets.merge_rows(spark, table_root, version, updates, "id", history.merge_current, _CURRENT_STORED)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored current-listing table, empty before its first merge."""
    return buckets.read_merged(spark, table_root, _CURRENT_STORED).select(*history.CURRENT_COLUMNS)


def listing_current_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all landed rows into a stored current-listing table and return it."""
    root = new_work_dir(spark, "current_listing") + "/current"
    merge_into_current(spark, root, tables.landing_table(spark, base_dir))
    return read_current(spark, root)


# --- incremental refresh ---------------------------------------------------


GROUP_COLUMN = "_group"


def _one_of(column: str, values: list) -> Column:
    """Whether a column holds one of ``values``, which may include None."""
    named = [value for value in values if value is not None]
    found = F.col(column).isin(*named) if named else F.lit(False)
    return found | F.col(column).isNull() if None in values else found


def rewrite_touched_partitions(
    spark: SparkSession, paths: LayerPaths, new_silver: DataFrame, group: str, stage: str
) -> None:
    """Rewrite only the silver state partitions that receive rows of ``group``.

    Silver rows carry the group that added them (a column readers of the
    listing schema do not see). The touched partitions' rows of other groups,
    read with partition pruning, plus this group's rows are staged and written
    back with dynamic partition overwrite, which replaces exactly those
    partition folders; a rerun of the same group gives the same partitions.
    """
    tagged = new_silver.withColumn(GROUP_COLUMN, F.lit(group))
    if not snapshots.exists(spark, paths.silver):
        files.write_partitioned(tagged, paths.silver, "state")
        return
    # A declared schema keeps states such as '01' as text; folder names alone would read as numbers.
    schema = T.StructType([*LISTING_SCHEMA.fields, T.StructField(GROUP_COLUMN, tagged.schema[GROUP_COLUMN].dataType)])
    # The states are a partition filter; the driver lists their folders in any case.
    touched = [r["state"] for r in new_silver.select("state").distinct().collect()]
    current = spark.read.schema(schema).parquet(paths.silver).where(
        _one_of("state", touched) & (F.col(GROUP_COLUMN) != group)
    )
    files.write_partitioned(current.unionByName(tagged), stage, "state")
    (
        spark.read.schema(schema).parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("state")
        .parquet(paths.silver)
    )


def read_incremental_bronze(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Bronze of an incremental refresh: the rows that every group added."""
    return buckets.read_rows(spark, paths.bronze, LISTING_SCHEMA)


RUN_LOG = "run_id long, group int"


def _next_group(spark: SparkSession, landing: DataFrame, paths: LayerPaths, max_runs: int) -> tuple[int, list[int]]:
    """Number and run ids of the group to process: one that was begun but not finished, else a new one."""
    planned_log = f"{paths.root}/planned_runs"
    planned = _read_log(spark, planned_log, RUN_LOG)
    done = _read_log(spark, f"{paths.root}/processed_runs", RUN_LOG).agg(F.max("group")).first()[0] or 0
    begun = [r["run_id"] for r in planned.where(F.col("group") == done + 1).orderBy("run_id").collect()]
    if begun:
        return done + 1, begun
    landed = landing.select("run_id").distinct()
    pending = landed.join(planned, landed["run_id"].eqNullSafe(planned["run_id"]), "left_anti")
    # The group is a short list of run ids, used as a pushed-down filter.
    runs = [r["run_id"] for r in pending.orderBy("run_id").limit(max_runs).collect()]
    if runs:
        plan = spark.createDataFrame([(run, done + 1) for run in runs], RUN_LOG)
        plan.coalesce(1).write.mode("append").parquet(planned_log)
    return done + 1, runs


def refresh_increment(
    spark: SparkSession, landing: DataFrame, paths: LayerPaths, max_runs: int = 50
) -> list[int]:
    """Process the next group of unprocessed runs (at most ``max_runs``, lowest run ids first).

    The group's new distinct listing rows become its own version of bronze, which
    is kept in buckets by row hash: only those that the group's rows fall into
    are read. The silver partitions of the states they touch are
    rewritten, and gold version ``k`` is published as version ``k - 1`` plus
    the new counts, ``k`` being the group's number. The group's run ids are
    stored before its first write and recorded as processed last. A group that
    failed part-way is therefore redone whole by the next call, with the same
    runs and the same result, whatever has landed since; a call with nothing
    pending writes nothing and returns an empty list.
    """
    number, group = _next_group(spark, landing, paths, max_runs)
    if not group:
        return []
    tag = f"{number:09d}"
    rows = layers.bronze_rows(landing.where(_one_of("run_id", group)))
    new_silver = layers.normalize_silver(buckets.add_new_rows(spark, paths.bronze, number, rows))
    rewrite_touched_partitions(spark, paths, new_silver, tag, f"{paths.root}/_staging/{tag}/silver")
    gold = layers.gold_counts(new_silver)
    if number > 1:
        previous = spark.read.schema(GOLD_SCHEMA).parquet(snapshots.version_path(paths.gold, number - 1))
        gold = layers.add_counts(previous, gold)
    files.write_parquet(gold, snapshots.version_path(paths.gold, number))
    finished = spark.createDataFrame([(run, number) for run in group], RUN_LOG)
    finished.coalesce(1).write.mode("append").parquet(f"{paths.root}/processed_runs")
    return group


def incremental_gold_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh bronze, silver and gold group by group until no run is pending; returns gold."""
    paths = LayerPaths(new_work_dir(spark, "incremental_refresh"))
    landing = tables.landing_table(spark, base_dir)
    while refresh_increment(spark, landing, paths):
        pass
    latest = snapshots.latest(spark, paths.gold)
    if latest is None:
        return spark.createDataFrame([], GOLD_SCHEMA)
    return spark.read.schema(GOLD_SCHEMA).parquet(latest)


INCREMENTAL_GOLD_REFRESH_SQL = GOLD_REFRESH_SQL
