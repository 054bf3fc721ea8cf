"""Comparing stored tables with what they should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_SCHEMA = (
    "layer string, stored_rows bigint, expected_rows bigint, missing_rows bigint, unexpected_rows bigint, passed boolean"
)


def table_difference(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row with both row counts, the expected rows that are not stored and the stored rows that are not expected.

    Rows are compared on all columns of ``expected``, repeats one by one; NULL
    equals NULL and NaN equals NaN. Stored rows count up and expected rows down
    in a single grouped sum, which collapses repeats before the shuffle.
    """
    columns = expected.columns
    signed = stored.select(*columns, F.lit(1).alias("_stored"), F.lit(0).alias("_expected")).unionByName(
        expected.select(*columns, F.lit(0).alias("_stored"), F.lit(1).alias("_expected"))
    )
    per_row = signed.groupBy(*columns).agg(F.sum("_stored").alias("_stored"), F.sum("_expected").alias("_expected"))
    surplus = F.col("_stored") - F.col("_expected")
    total = lambda amount, name: F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias(name)
    return per_row.agg(
        total(F.col("_stored"), "stored_rows"),
        total(F.col("_expected"), "expected_rows"),
        total(F.greatest(-surplus, F.lit(0)), "missing_rows"),
        total(F.greatest(surplus, F.lit(0)), "unexpected_rows"),
    )
