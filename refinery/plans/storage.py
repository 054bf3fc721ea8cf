"""Looking after stored layers: auditing them, and archiving what has been refined."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery import tables
from refinery.operators import layers
from refinery.operators.audit import AUDIT_SCHEMA, table_difference
from refinery.plans.refresh import LayerPaths, read_gold, read_silver
from refinery.schema import LANDING_SCHEMA, LISTING_SCHEMA
from refinery.session import new_work_dir
from refinery.sources import files, snapshots


def audit_layers(spark: SparkSession, landing: DataFrame, paths: LayerPaths) -> DataFrame:
    """Bronze, silver and gold, each compared with what the layer before it yields now.

    A layer that is absent or cannot be read fails and counts no stored rows;
    one whose predecessor cannot be read fails with unknown counts. The other
    layers are audited all the same.
    """
    read_bronze = lambda: spark.read.schema(LISTING_SCHEMA).parquet(paths.bronze)
    read_stored_silver = lambda: read_silver(spark, paths)
    audits = {
        "bronze": (read_bronze, lambda: layers.bronze_rows(landing)),
        "silver": (read_stored_silver, lambda: layers.normalize_silver(read_bronze())),
        "gold": (lambda: read_gold(spark, paths), lambda: layers.gold_counts(read_stored_silver())),
    }
    return spark.createDataFrame([(layer, *_audited(*audit)) for layer, audit in audits.items()], AUDIT_SCHEMA)


def _audited(read: Callable[[], DataFrame], derive: Callable[[], DataFrame]) -> tuple:
    """The counts of one layer and whether it passes."""
    for stored in (read, lambda: derive().limit(0)):
        try:
            counts = tuple(table_difference(stored(), derive()).first())
        except Exception:  # what cannot be read has failed its audit
            continue
        return *counts, stored is read and counts[0] > 0 and counts[2:] == (0, 0)
    return None, None, None, None, False


class MonthlyBatches:
    """Landed rows refined month by month: landing, archive and bronze snapshots below one root.

    ``clean_up`` asks for the moves and removals; without it every batch stays
    in the landing and every snapshot is kept. Only folders that this object
    has written itself are ever moved or removed.
    """

    def __init__(self, spark: SparkSession, root: str, clean_up: bool = False, kept_snapshots: int = 2):
        self.spark, self.root, self.clean_up, self.kept_snapshots = spark, root, clean_up, kept_snapshots
        self.landing, self.archive, self.bronze = f"{root}/landing", f"{root}/archive", f"{root}/bronze"
        self.landed: list[str] = []
        self.published: dict[str, int] = {}

    def land(self, rows: DataFrame) -> None:
        """Land rows of one call as batches, one folder per calendar month of ``landed_at``."""
        month = F.date_format("landed_at", "yyyy-MM-01")
        rows.select(*LANDING_SCHEMA.names, month.alias("month")).write.partitionBy("month").parquet(self.landing)
        fs, folder = snapshots.filesystem(self.spark, self.landing)
        names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
        self.landed = sorted(name for name in names if name.startswith("month="))

    def refine(self) -> None:
        """Take up the landed batches, oldest first.

        Each batch gives a new bronze snapshot: the rows of the one before and
        the batch's own. Only then does the batch move to the archive, in one
        rename, and do snapshots beyond the newest go. A batch whose snapshot
        fails stays in the landing, with those after it, and the next call
        goes on from there.
        """
        while self.landed:
            batch = self.landed[0]
            rows = self.spark.read.schema(LANDING_SCHEMA).parquet(f"{self.landing}/{batch}")
            bronze, version = layers.bronze_rows(rows), len(self.published) + 1
            if self.published:
                before = snapshots.version_path(self.bronze, version - 1)
                bronze = bronze.unionByName(self.spark.read.schema(LISTING_SCHEMA).parquet(before)).distinct()
            files.write_parquet(bronze, snapshots.version_path(self.bronze, version))
            if self.clean_up:
                self._move(f"{self.landing}/{batch}", f"{self.archive}/{batch}")
            self.published[batch] = version
            self.landed.pop(0)
            if self.clean_up and version > self.kept_snapshots:
                fs, old = snapshots.filesystem(self.spark, snapshots.version_path(self.bronze, version - self.kept_snapshots))
                fs.delete(old, True)

    def _move(self, source: str, target: str) -> None:
        fs, goal = snapshots.filesystem(self.spark, target)
        fs.mkdirs(goal.getParent())
        if not fs.rename(snapshots.filesystem(self.spark, source)[1], goal):
            raise OSError(f"could not move {source} to {target}")

    def _rows_by_month(self, folder: str, name: str) -> DataFrame:
        """Stored rows per month, from the files' own counts."""
        schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("month", T.DateType())])
        try:
            stored = self.spark.read.schema(schema).parquet(folder)
            return stored.groupBy("month").agg(F.count(F.lit(1)).alias(name))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], f"month date, {name} bigint")

    def inventory(self) -> DataFrame:
        """Per month: its rows in the landing and in the archive, and the rows of its snapshot (NULL once removed)."""
        held = []
        for batch, version in self.published.items():
            path = snapshots.version_path(self.bronze, version)
            rows = self.spark.read.schema(LISTING_SCHEMA).parquet(path).count() if snapshots.exists(self.spark, path) else None
            held.append((batch.removeprefix("month="), rows))
        counts = self.spark.createDataFrame(held, "month string, snapshot_rows bigint").withColumn("month", F.to_date("month"))
        zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
        return (
            self._rows_by_month(self.landing, "landing_rows")
            .join(self._rows_by_month(self.archive, "archived_rows"), "month", "full")
            .join(counts, "month", "left")
            .select("month", zero("landing_rows"), zero("archived_rows"), "snapshot_rows")
        )


def landing_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refine the landed rows month by month with clean-up, and show where everything is at the end."""
    batches = MonthlyBatches(spark, new_work_dir(spark, "landing_cleanup"), clean_up=True)
    batches.land(tables.landing_table(spark, base_dir))
    batches.refine()
    return batches.inventory()


LANDING_CLEANUP_SQL = """
WITH months AS (
  SELECT CAST(date_trunc('month', landed_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS archived_rows
  FROM brewery_landing GROUP BY 1
),
placed AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS age FROM months),
bronze AS (
  SELECT m.month, CAST(count(*) AS BIGINT) AS snapshot_rows
  FROM placed m, LATERAL (
    SELECT DISTINCT id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
           country, longitude, latitude, phone, website_url, state, street
    FROM brewery_landing WHERE id IS NOT NULL AND CAST(date_trunc('month', landed_at) AS DATE) <= m.month
  )
  WHERE m.age <= 2 GROUP BY m.month
)
SELECT month, CAST(0 AS BIGINT) AS landing_rows, archived_rows, snapshot_rows FROM months LEFT JOIN bronze USING (month)
"""
