"""The layer transforms: landing -> quarantine + bronze -> silver -> gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.columns import empty_to_null, upper_trim
from refinery.schema import LISTING_COLUMNS


def listing_columns(df: DataFrame) -> DataFrame:
    """Restrict a landed table to the sixteen listing columns."""
    return df.select(*LISTING_COLUMNS)


def quarantine_rows(landing: DataFrame, key: str = "id") -> DataFrame:
    """Landed rows without a key, repeats kept. The empty string is a key."""
    return listing_columns(landing.where(F.col(key).isNull()))


def bronze_rows(landing: DataFrame, key: str = "id") -> DataFrame:
    """Distinct listing rows among landed rows with a key.

    Distinctness is on all sixteen columns: NULLs compare equal, NaN equals NaN
    and nothing is trimmed or case-folded, so rows sharing only an id all stay.
    Spark plans this as a partial aggregate before the shuffle, so repeated
    rows collapse map-side.
    """
    return listing_columns(landing.where(F.col(key).isNotNull())).distinct()


def split_landing(landing: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(quarantine, bronze) of a landed table."""
    return quarantine_rows(landing, key), bronze_rows(landing, key)


def normalize_silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver normalisation, one output row per input row.

    ``name`` is upper-cased then trimmed, ``city`` trimmed, ``state``
    upper-cased with the empty string turned into NULL (a partitioned store
    cannot tell the two apart). Only spaces are trimmed; ``state`` keeps its
    outer spaces and ``city`` its case. The result is idempotent. Columns
    named in ``keep`` (such as a run id) are carried along in front.
    """
    return bronze.withColumns(
        {
            "name": upper_trim("name"),
            "city": F.trim(F.col("city")),
            "state": empty_to_null(F.upper(F.col("state"))),
        }
    ).select(*keep, *LISTING_COLUMNS)


def gold_counts(silver: DataFrame, keys=("state", "brewery_type")) -> DataFrame:
    """Listings per (state, type); NULL is a group of its own, types are used as stored."""
    return silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def add_counts(gold: DataFrame, more: DataFrame) -> DataFrame:
    """Two gold tables of different listings as one."""
    both = gold.unionByName(more)
    return both.groupBy("state", "brewery_type").agg(F.sum("count").cast("long").alias("count"))


def silver_from_landing(landing: DataFrame) -> DataFrame:
    return normalize_silver(bronze_rows(landing))


def gold_from_landing(landing: DataFrame) -> DataFrame:
    return gold_counts(silver_from_landing(landing))


def quarantine_recovery(landing: DataFrame, key: str = "id") -> DataFrame:
    """Quarantined listings whose other fields match listings that carry an id.

    Both sides are reduced to distinct listings first (repeats and blank rows
    collapse in map-side aggregates), then joined NULL-safe on the fifteen
    other fields. ``recovered_id`` is set only when exactly one id matches.
    """
    fields = [c for c in LISTING_COLUMNS if c != key]
    rejects = (
        landing.where(F.col(key).isNull())
        .groupBy(*fields)
        .agg(F.count(F.lit(1)).cast("long").alias("quarantined_rows"))
    )
    candidates = (
        landing.where(F.col(key).isNotNull())
        .groupBy(*[F.col(c).alias(f"_c_{c}") for c in fields])
        .agg(
            F.count_distinct(key).cast("long").alias("candidate_ids"),
            F.min(key).alias("_first"),
        )
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in fields]
    return rejects.join(candidates, cond).select(
        *fields,
        "quarantined_rows",
        "candidate_ids",
        F.when(F.col("candidate_ids") == 1, F.col("_first")).alias("recovered_id"),
    )
