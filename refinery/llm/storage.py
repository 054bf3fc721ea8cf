"""Files and tables that a job keeps in the cluster's shared folder while it runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from refinery.session import new_work_dir


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once as Parquet below the shared folder and read back.

    Later steps then start from the files: they see the same rows however
    often they run, and a lost executor costs no recomputation of ``rows``.
    """
    path = new_work_dir(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tables written inside free the disk of their shuffles once they are written, not when the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of ``uri`` and the path in it, for tasks that write or read whole files."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)
