"""Reading the input tables of a deployment folder (``<base>/<table>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession

from refinery.schema import LISTING_COLUMNS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The input table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def landing_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed listing rows with their run and timestamps."""
    return read_table(spark, base_dir, "brewery_landing")


def landing_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows restricted to the sixteen listing columns."""
    return landing_table(spark, base_dir).select(*LISTING_COLUMNS)


def api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_pages")


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_lines")


def quality_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quality_summaries")


def check_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "check_reports")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quality_rules")
