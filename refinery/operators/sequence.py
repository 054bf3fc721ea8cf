"""Numbering rows within large groups without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(df: DataFrame, group: str | list[str], order: list[str], bucket: Column) -> DataFrame:
    """Adds ``idx``, the 1-based position of each row within its group in ``order``.

    ``bucket`` must be monotone in ``order`` (such as the day of a time).
    Offsets come from a running sum over per-bucket counts (one row per
    bucket), and positions within a bucket from a window over that bucket
    only, so a large group is spread over many tasks.
    """
    keys = [group] if isinstance(group, str) else list(group)
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        with_bucket.withColumn("_rn", F.row_number().over(within))
        .join(offsets, [*keys, "_bucket"])
        .withColumn("idx", F.col("_offset") + F.col("_rn"))
        .drop("_bucket", "_rn", "_offset")
    )
