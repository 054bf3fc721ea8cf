"""File sinks and scans of the layers, with options chosen so values survive a round trip."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.functions import json as J

# Timestamps keep their microseconds in text formats.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Landed files are read however old they are: backfills and copied files keep their old times.
MAX_FILE_AGE = "36500d"

# CSV with header; NULL written as \N so it stays apart from '' (written as ""),
# no trimming, RFC 4180 quoting so commas, quotes and line breaks survive.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace a JSON Lines folder; NULL fields are left out, files are written in parallel."""
    (
        df.write.mode("overwrite")
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("ignoreNullFields", "true")
        .json(path)
    )


def json_rows(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of JSON Lines held in a column ``value``: one per object, also of those in an array.

    Missing keys give NULL and unknown keys are ignored. A line that is not
    exactly one JSON object or array gives an all-NULL row, so that nothing is
    lost in silence; blank lines give nothing.
    """
    text = F.when(J.parse("value").isNotNull(), F.col("value"))
    rows = F.from_json(text, T.ArrayType(schema), {"timestampNTZFormat": TIMESTAMP_NTZ_FORMAT})
    broken = F.array(F.lit(None).cast(schema))
    return (
        lines.where(F.col("value").rlike("\\S"))
        .select(F.explode(F.coalesce(rows, broken)).alias("_row"))
        .select("_row.*")
    )


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a folder of JSON Lines files under a declared schema, as ``json_rows`` reads them."""
    return json_rows(spark.read.text(path).select("value"), schema)


def csv_rows(df: DataFrame) -> DataFrame:
    """Rows ready for a CSV sink: texts that begin with a backslash get another one, which keeps ``\\N`` apart from NULL."""
    return df.select(*_texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)))


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV folder with header. An empty input still replaces the folder."""
    csv_rows(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv``; values with line breaks come back whole."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return rows.select(*_texts(rows, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(c)))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> list[Column]:
    """All columns, with ``change`` applied to those of text."""
    return [
        change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema
    ]


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, key: str) -> None:
    """Replace a table with one directory per key value (NULL goes to the default partition).

    Rows are rebalanced on the key first, so each directory gets few files;
    adaptive execution splits an oversized key over several writer tasks.
    """
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table by its schema: key values stay strings exactly as written."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_parquet_tree(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Union of every ``*.parquet`` file anywhere below ``path``, by column name.

    A missing folder or one without such files gives an empty table of ``schema``.
    """
    try:
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(path)
            .select(*schema.names)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
