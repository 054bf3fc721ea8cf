"""Row-level profiles of a listing layer: NULL shares, outliers, repeated keys, spelling variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.columns import (
    count_where,
    has_web_scheme,
    web_host,
    latitude_out_of_range,
    longitude_out_of_range,
    safe_percentage,
    unknown_type_filter,
    web_scheme_filter,
)
from refinery.schema import LISTING_COLUMNS


def column_null_profile(df: DataFrame, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """NULL count and share of each column, in one scan ('' and NaN are not NULL)."""
    wide = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[count_where(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select("total_records", rows).select(
        "column_name",
        F.col("total_records").cast("long"),
        F.col("null_count").cast("long"),
        safe_percentage("null_count", "total_records").alias("null_percentage"),
    )


def null_profile_by_group(
    df: DataFrame, group: str, columns: Sequence[str]
) -> DataFrame:
    """Per group value (NULL included) and column: rows, NULL count and NULL share."""
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        *[count_where(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(group, "rows", rows).select(
        group,
        "column_name",
        F.col("rows").cast("long"),
        F.col("null_count").cast("long"),
        safe_percentage("null_count", "rows").alias("null_percentage"),
    )


def valid_url_rows(df: DataFrame, column: str = "website_url") -> DataFrame:
    """Rows whose address starts with an http or https scheme (filter pushed to the scan)."""
    return df.where(web_scheme_filter(column))


def unknown_type_rows(df: DataFrame, column: str = "brewery_type") -> DataFrame:
    """Rows with a non-NULL type outside the accepted list (filter pushed to the scan)."""
    return df.where(unknown_type_filter(column))


def coordinate_outliers(df: DataFrame) -> DataFrame:
    """Rows with a NaN or out-of-bounds coordinate, naming which one."""
    lat_bad = latitude_out_of_range("latitude")
    lon_bad = longitude_out_of_range("longitude")
    violation = (
        F.when(lat_bad & lon_bad, F.lit("both"))
        .when(lat_bad, F.lit("latitude"))
        .otherwise(F.lit("longitude"))
    )
    return df.where(lat_bad | lon_bad).select("id", "latitude", "longitude", violation.alias("violation"))


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def spelling_variants(df: DataFrame, column: str = "state") -> DataFrame:
    """Raw spellings that fold to the same trimmed, upper-cased value.

    Only canonical values with at least two raw spellings are kept. The
    window runs over the (canonical, raw) aggregate, one row per spelling.
    """
    raw = F.col(column)
    counted = (
        df.where(raw.isNotNull() & (raw != ""))
        .groupBy(F.upper(F.trim(raw)).alias("canonical_state"), raw.alias("raw_state"))
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical_state"))
    return (
        counted.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("canonical_state", "raw_state", "rows")
    )


def website_host_profile(df: DataFrame, column: str = "website_url") -> DataFrame:
    """Per website host (lower-cased, without scheme, ``www.`` or path): listings and rows with a bad scheme."""
    host = web_host(column)
    return (
        df.select(host.alias("host"), has_web_scheme(column).alias("_ok"))
        .where(F.length("host") > 0)
        .groupBy("host")
        .agg(F.count(F.lit(1)).cast("long").alias("listings"), count_where(~F.col("_ok")).alias("invalid_scheme_rows"))
        .withColumn("invalid_percentage", safe_percentage("invalid_scheme_rows", "listings"))
    )


def coordinate_repairs(df: DataFrame, scale: float = 1e6) -> DataFrame:
    """Out-of-range coordinates that become valid when swapped, or else when divided by ``scale``."""
    lat, lon = F.col("latitude"), F.col("longitude")

    def valid(la, lo):
        return la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)

    usable = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    swap_ok = valid(lon, lat)
    scale_ok = valid(lat / scale, lon / scale)
    repair = F.when(swap_ok, F.lit("swap")).when(scale_ok, F.lit("scale"))
    return (
        df.where(usable & ~valid(lat, lon))
        .select("id", "latitude", "longitude", repair.alias("repair"))
        .where(F.col("repair").isNotNull())
        .select(
            "id", "latitude", "longitude", "repair",
            F.when(F.col("repair") == "swap", lon).otherwise(lat / scale).alias("repaired_latitude"),
            F.when(F.col("repair") == "swap", lat).otherwise(lon / scale).alias("repaired_longitude"),
        )
    )


def name_spelling_variants(df: DataFrame, column: str = "name", group: str = "state") -> DataFrame:
    """Names of one state that are equal up to inner spacing, case and accents, when spelled in several ways.

    Names are compared under Spark's case- and accent-insensitive Unicode
    collation after runs of white space are collapsed, so 'CAFÉ  ROUGE' and
    'CAFE ROUGE' (or 'STRAßE' and 'STRASSE') fall together. Spellings are
    counted per (state, name) first; the window then runs over that
    aggregate, one row per spelling.
    """
    spellings = (
        df.where(F.col(column).isNotNull())
        .groupBy(group, F.col(column).alias("name"))
        .agg(F.count(F.lit(1)).cast("long").alias("listings"))
        .withColumn("_key", F.collate(F.regexp_replace("name", "\\s+", " "), "UNICODE_CI_AI"))
    )
    same = Window.partitionBy(group, "_key")
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(same))
        .withColumn("name_group", F.min("name").over(same))
        .where(F.col("_n") >= 2)
        .select(group, "name_group", "name", "listings")
    )
